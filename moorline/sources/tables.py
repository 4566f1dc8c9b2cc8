"""Readers for a fleet's input tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from moorline import filesystem
from moorline.session import create_empty_df
from moorline.sources import schemas


@dataclass(frozen=True)
class FleetTables:
    """A directory with one Parquet file or dataset per table, named ``<table>.parquet``.

    ``variables`` maps table names to DDL for columns beyond the base schema, such as
    ``"salinity double"``. ``replaced`` overrides tables with DataFrames from other sources.
    """

    spark: SparkSession
    folder: str
    variables: Mapping[str, str] = field(default_factory=dict)
    replaced: Mapping[str, DataFrame] = field(default_factory=dict)

    def path(self, table: str) -> str:
        """Return the table's Parquet path."""
        return f"{self.folder}/{table}.parquet"

    def schema(self, table: str) -> str:
        """Return the table's schema as a DDL string."""
        return ", ".join(
            filter(None, [schemas.BY_TABLE[table], self.variables.get(table)])
        )

    def with_all_variables(self, table: str = "observations") -> "FleetTables":
        """Return these tables with ``table`` extended to every variable in its Parquet footers."""
        if not filesystem.exists(self.spark, self.path(table)):
            return self
        base_columns = StructType.fromDDL(schemas.BY_TABLE[table]).names
        extra_df = self.spark.read.parquet(self.path(table), mergeSchema=True).drop(
            *base_columns
        )
        return replace(
            self, variables={**self.variables, table: extra_df.schema.toDDL()}
        )

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema, or return its override."""
        if table in self.replaced:
            return self.replaced[table]
        return self.spark.read.schema(self.schema(table)).parquet(self.path(table))

    @property
    def observations(self) -> DataFrame:
        """Rows from delivered files awaiting processing. May contain duplicates."""
        return self.read("observations")

    @property
    def stored_rows(self) -> DataFrame:
        """Rows in the live stores; ``row_id`` gives the append order."""
        return self.read("stored_rows")

    @property
    def listed_files(self) -> DataFrame:
        """Entries in the source's result directories, with the headers of landed files."""
        return self.read("listed_files")

    @property
    def stores(self) -> DataFrame:
        """The axis and consolidated metadata document of each store."""
        return self.read("stores")

    @property
    def bucket_objects(self) -> DataFrame:
        """A listing of the object store."""
        return self.read("bucket_objects")

    @property
    def stream_configs(self) -> DataFrame:
        """One row per config document."""
        return self.read("stream_configs")

    @property
    def status_log(self) -> DataFrame:
        """The history of harvest status updates for each stream."""
        return self.read("status_log")

    @property
    def request_log(self) -> DataFrame:
        """Data requests with the source's estimate and response."""
        return self.read("request_log")

    @property
    def instruments(self) -> DataFrame:
        """The source's inventory of instruments and their available streams."""
        return self.read("instruments")

    @property
    def stream_definitions(self) -> DataFrame:
        """Parameter definitions for each stream type."""
        return self.read("stream_definitions")

    @property
    def sheet_rows(self) -> DataFrame:
        """Rows from manually maintained worksheets and lookup tables."""
        return self.read("sheet_rows")

    @property
    def responses(self) -> DataFrame:
        """Raw responses from the source's services."""
        return self.read("responses")

    @property
    def array_files(self) -> DataFrame:
        """The binary file contents of full deliveries."""
        return self.read("array_files")

    @property
    def calibrations(self) -> DataFrame:
        """Calibration sheets for spectral instruments. Empty if this optional table is absent."""
        name = "calibrations"
        table_exists = name in self.replaced or filesystem.exists(
            self.spark, self.path(name)
        )
        return (
            self.read(name)
            if table_exists
            else create_empty_df(self.spark, self.schema(name))
        )
