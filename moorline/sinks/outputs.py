"""A directory of named outputs, each fully overwritten by the job that writes it."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from moorline import filesystem
from moorline.session import create_empty_df

FORMAT_OPTIONS = {
    "parquet": {"compression": "zstd", "parquet.page.verify-checksum.enabled": "true"},
    "json": {
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "ignoreNullFields": "false",
        "maxStringLen": str(2**31 - 1),
    },
}
EDITION, _LATEST = "edition", "latest"
_OUTPUT_NAME_PATTERN = re.compile(r"[a-z][\w-]*(/[a-z][\w-]*)*")


@dataclass(frozen=True)
class OutputFolder:
    """Tables, reports and documents stored in subdirectories of ``root``.

    Each output is written as a single ``edition=latest`` partition. Dynamic partition overwrite
    stages the new data before replacing the partition, so a failed write leaves the previous
    version intact. Each save method reads back and returns the saved data.
    """

    spark: SparkSession
    root: str

    def folder(self, name: str) -> str:
        """Return the directory of an output or group of outputs."""
        if not _OUTPUT_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"not a plain output name: {name!r}")
        return f"{self.root}/{name}"

    def path(self, name: str) -> str:
        """Return the path of the partition that holds an output's files."""
        return f"{self.folder(name)}/{EDITION}={_LATEST}"

    def save_table(
        self, name: str, df: DataFrame, max_rows_per_file: int = 0
    ) -> DataFrame:
        """Save ``df`` as Parquet, optionally limiting each file to ``max_rows_per_file`` rows."""
        return self._save(name, df, "parquet", max_rows_per_file)

    def save_documents(self, name: str, df: DataFrame) -> DataFrame:
        """Save ``df`` as JSON Lines, one document per row."""
        return self._save(name, df, "json")

    def save_document_folders(
        self, name: str, df: DataFrame, *partition_cols: str
    ) -> DataFrame:
        """Save one JSON partition per key, to be served as a file. Other partitions are kept."""
        self._swap_in(
            name, df.hint("rebalance", *partition_cols), "json", partition_cols
        )
        return self._read(self.folder(name), "json", df)

    def _save(
        self, name: str, df: DataFrame, file_format: str, max_rows_per_file: int = 0
    ) -> DataFrame:
        path = self.path(name)
        previous_files = filesystem.list_names(self.spark, path)
        edition_df = df.select("*", lit(_LATEST).alias(EDITION))
        self._swap_in(name, edition_df, file_format, (EDITION,), max_rows_per_file)
        if filesystem.list_names(self.spark, path) == previous_files:
            # Dynamic partition overwrite is a no-op for empty input, so overwrite explicitly.
            create_empty_df(self.spark, df.schema).write.save(
                path, file_format, "overwrite"
            )
        return self._read(path, file_format, df)

    def _swap_in(
        self,
        name: str,
        df: DataFrame,
        file_format: str,
        partition_cols: tuple[str, ...],
        max_rows_per_file: int = 0,
    ) -> None:
        writer = df.write.options(
            maxRecordsPerFile=max_rows_per_file, partitionOverwriteMode="dynamic"
        )
        writer = writer.options(**FORMAT_OPTIONS[file_format]).partitionBy(
            *partition_cols
        )
        writer.save(self.folder(name), file_format, "overwrite")

    def _read(self, path: str, file_format: str, template_df: DataFrame) -> DataFrame:
        return self.spark.read.load(
            path, file_format, template_df.schema, **FORMAT_OPTIONS[file_format]
        )
