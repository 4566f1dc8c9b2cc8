"""Query the source's table of contents for available streams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from moorline.functions import names
from moorline.functions.times import parse_iso
from moorline.operators.lookups import first_by

SOURCE_ORDER = ("entry_id", "stream_index")


def select_instruments(
    instruments: DataFrame, designators: str | Sequence[str] | None
) -> DataFrame:
    """Filter instruments by a list or comma-separated string of designators; None keeps all."""
    if designators is None:
        return instruments
    designator_list = (
        designators.split(",") if isinstance(designators, str) else designators
    )
    return instruments.filter(
        col("reference_designator").isin([name.strip() for name in designator_list])
    )


def get_available_streams(instruments: DataFrame) -> DataFrame:
    """Return one row per stream entry that has a name and a method, with its times in UTC."""
    return (
        instruments.select("*", posexplode("streams").alias("stream_index", "offer"))
        .select(
            *SOURCE_ORDER,
            names.table_name(
                "reference_designator", "offer.method", "offer.stream"
            ).alias("table_name"),
            "reference_designator",
            "platform_code",
            "mooring_code",
            "instrument_code",
            "offer.method",
            "offer.stream",
            parse_iso("offer.begin_time").alias("begin_time"),
            parse_iso("offer.end_time").alias("end_time"),
            "offer.row_count",
        )
        .dropna(subset="table_name")
    )


def get_distinct_streams(instruments: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate available streams by ``table_name``, keeping ``columns`` from the first entry."""
    streams = get_available_streams(instruments).select(
        "table_name", *SOURCE_ORDER, *columns
    )
    return first_by(streams, ["table_name"], SOURCE_ORDER).drop(*SOURCE_ORDER)
