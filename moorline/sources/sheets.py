"""Manually maintained worksheets: asset sheets and lookup tables that configure the harvest."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, transform_values, when

from moorline.functions import json_values
from moorline.functions.columns import literal_map
from moorline.operators.lookups import first_by

# Worksheets approved for publishing.
ASSET_SHEETS = (
    "Arrays",
    "Areas",
    "Sites",
    "Infrastructures",
    "Instruments",
    "Streams",
    "Parameters",
    "Instrument-Groups",
    "DataProduct-Groups",
    "DataProducts",
    "POE",
)
# Columns whose values stay text even when they are TRUE or FALSE.
TEXT_HEADERS = ("wp_page", "wp_mapping")
PRIORITY_STAGES = (1, 2)


def sheet(sheet_rows: DataFrame, *sheet_names: str) -> DataFrame:
    """Return the rows of the given sheets, with ``cells`` parsed into a variant."""
    rows = sheet_rows.filter(col("sheet").isin(*sheet_names))
    return json_values.with_parsed_json(rows, "cells", json_values.parse("cells"))


def get_designators(sheet_rows: DataFrame, sheet_name: str) -> DataFrame:
    """Return a sheet's distinct, non-null ``reference_designator`` keys."""
    rows = sheet_rows.filter(col("sheet") == sheet_name)
    return rows.select("reference_designator").dropna().distinct()


def get_priority_instruments(sheet_rows: DataFrame) -> DataFrame:
    """Return the instruments that the site dictionary prioritizes for the nightly run."""
    return (
        sheet(sheet_rows, "site_dictionary")
        .filter(json_values.number("cells", "stage").isin(*PRIORITY_STAGES))
        .select("reference_designator")
        .dropna()
        .distinct()
    )


def get_calculation_limits(sheet_rows: DataFrame) -> DataFrame:
    """Return ``low``, ``high`` and ``spike`` limits for streams registered for quality flags."""
    limits = sheet(sheet_rows, "calculations").select(
        col("reference_designator").alias("table_name"),
        "line_id",
        *[
            json_values.number("cells", name).alias(name)
            for name in ("low", "high", "spike")
        ],
    )
    return first_by(
        limits.dropna(subset="table_name"), ["table_name"], ["line_id"]
    ).drop("line_id")


def axis_maxima(sheet_rows: DataFrame) -> DataFrame:
    """Return the maximum axis size (``max_size``) of each instrument ``family`` that has one."""
    return (
        sheet(sheet_rows, "axis_maxima")
        .select(
            "line_id",
            col("reference_designator").alias("family"),
            json_values.integer("cells", "max_size").alias("max_size"),
        )
        .filter((col("max_size") > 0) & (col("family") != ""))
    )


def parse_asset_rows(sheet_rows: DataFrame) -> DataFrame:
    """Parse asset sheet rows into an ``asset_table`` name and typed ``cells`` keyed by header.

    TRUE and FALSE are parsed as ``bool_value`` outside ``TEXT_HEADERS``; the rest as ``text_value``.
    """

    def parse_cell(header: Column, text: Column) -> Column:
        is_boolean = text.isin("TRUE", "FALSE") & ~header.isin(*TEXT_HEADERS)
        return struct(
            when(~is_boolean, text).alias("text_value"),
            when(is_boolean, text == "TRUE").alias("bool_value"),
        )

    raw_cells = json_values.members_as_text("cells_text", "cells")
    table_names = literal_map({name: name.lower() for name in ASSET_SHEETS})
    return sheet(
        sheet_rows.withColumn("cells_text", col("cells")), *ASSET_SHEETS
    ).select(
        "line_id",
        table_names[col("sheet")].alias("asset_table"),
        "reference_designator",
        transform_values(raw_cells, parse_cell).alias("cells"),
    )
