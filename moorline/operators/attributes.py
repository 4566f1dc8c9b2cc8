"""Extract and merge the metadata attributes of delivered files and stores.

Attribute rows are ``(variable, attribute, attr_value)``; ``variable`` is empty for global ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat,
    explode,
    inline,
    lit,
    map_filter,
    struct,
    transform,
    transform_values,
    translate,
)

from moorline.functions import json_values
from moorline.functions.columns import case_when, literal_map, merge_maps
from moorline.functions.times import format_iso_timestamp
from moorline.operators.deliveries import FILE_ORDER
from moorline.operators.lookups import join_lookup, last_by
from moorline.settings import Settings
from moorline.sources.listings import classify_entries, with_header
from moorline.sources.store_metadata import VariableExpressions, get_readable_stores

GLOBAL = ""
ATTRIBUTE_KEY = ("table_name", "variable", "attribute")
COORDINATES = ("time", "bin")

# Default long names for variables without one, matched by exact name and then by substring.
LONG_NAMES = {
    "lat": "Location Latitude",
    "lon": "Location Longitude",
    "obs": "Observation",
    "deployment": "Deployment Number",
    "id": "Observation unique id",
}
LONG_NAMES_BY_PART = {
    "qc_results": "QC Checks Results",
    "qc_executed": "QC Checks Executed",
}

# Global attributes that are specific to a request or its author, so are excluded from stores.
REQUEST_ATTRIBUTES = (
    "time_coverage_resolution",
    "uuid",
    "creator_email",
    "contributor_name",
    "contributor_role",
    "acknowledgement",
    "requestUUID",
    "feature_Type",
)


def _drop_null_attributes(attributes: Column) -> Column:
    return map_filter(attributes, lambda _, value: value.isNotNull())


def _normalize_cf_attributes(name: Column, variable: Column) -> Column:
    """Normalize a header variable's attributes to follow the CF conventions."""

    def normalize_value(attribute: Column, value: Column) -> Column:
        return case_when(
            # The source writes degrees with an ordinal indicator, which unit parsers reject.
            ((attribute == "units") & (value == "ºC"), "degree_C"),
            (attribute == "ancillary_variables", translate(value, ",", " ")),
            otherwise=value,
        )

    fallback = case_when(
        *[(name.contains(k), text) for k, text in LONG_NAMES_BY_PART.items()]
    )
    defaults = literal_map(
        {"long_name": coalesce(literal_map(LONG_NAMES)[name], fallback)}
    )
    normalized = transform_values(
        json_values.attributes(variable, "attrs"), normalize_value
    )
    return merge_maps(_drop_null_attributes(defaults), normalized)


def variable_attributes(headers: DataFrame) -> DataFrame:
    """Return one row per normalized variable attribute in the ``with_header`` output."""
    variables = headers.select(
        "file_id", "table_name", explode("variables").alias("variable", "described")
    )
    attributes = _normalize_cf_attributes(col("variable"), col("described"))
    return variables.select(
        "file_id",
        "table_name",
        "variable",
        explode(attributes).alias("attribute", "attr_value"),
    )


def global_attributes(
    headers: DataFrame, request_log: DataFrame, settings: Settings
) -> DataFrame:
    """Extract global attributes from ``with_header`` output, adding ownership and date metadata."""
    downloads = request_log.groupBy("result.listing").agg(
        F.min("result.request_dt").alias("downloaded")
    )
    provenance = {
        "comment": settings.comment,
        "Notes": settings.notes,
        "Owner": settings.owner,
        "date_downloaded": col("downloaded"),
        "date_processed": settings.now.isoformat(),
        **settings.extra_attributes,
    }
    merged = merge_maps("attributes", _drop_null_attributes(literal_map(provenance)))
    retained = map_filter(merged, lambda name, _: ~name.isin(*REQUEST_ATTRIBUTES))
    return join_lookup(headers, downloads, ["listing"], "left").select(
        "file_id",
        "table_name",
        lit(GLOBAL).alias("variable"),
        explode(retained).alias("attribute", "attr_value"),
    )


def stored_attributes(stores: DataFrame) -> DataFrame:
    """Return one row per global or variable attribute in the stores' metadata documents."""
    global_entry = struct(lit(GLOBAL).alias("name"), "attributes")
    variable_entries = transform(
        "variables",
        lambda entry: struct(*VariableExpressions(entry).fields("name", "attributes")),
    )
    entries = get_readable_stores(stores).select(
        "table_name", inline(concat(array(global_entry), variable_entries))
    )
    return entries.select(
        "table_name",
        col("name").alias("variable"),
        explode("attributes").alias("attribute", "attr_value"),
    )


def get_latest_headers(listed_files: DataFrame) -> DataFrame:
    """Return each stream's latest data file with a readable header, including the header text."""
    data_files = classify_entries(listed_files.dropna(subset="header")).filter(
        "kind = 'data'"
    )
    readable = with_header(data_files).select(
        "table_name", *FILE_ORDER, "listing", "header"
    )
    return last_by(readable, ["table_name"], FILE_ORDER)


def delivered_attributes(
    files: DataFrame, stores: DataFrame, request_log: DataFrame, settings: Settings
) -> DataFrame:
    """Extract global and data variable attributes from one file per stream.

    Only data variables present in both the file and its store are included.
    """
    headers = with_header(files)
    delivered = global_attributes(headers, request_log, settings).unionByName(
        variable_attributes(headers).filter(~col("variable").isin(GLOBAL, *COORDINATES))
    )
    names = array_append(col("variables.name"), GLOBAL)
    store_vars = get_readable_stores(stores).select(
        "table_name", explode(names).alias("variable")
    )
    return delivered.join(store_vars, ["table_name", "variable"]).drop("file_id")


def merge_attributes(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Upsert delivered attributes into stored ones. ``effect`` is ADDED, CHANGED or KEPT."""
    old, new = col("old"), col("new")
    joined = stored.withColumnRenamed("attr_value", "old").join(
        delivered.withColumnRenamed("attr_value", "new"), list(ATTRIBUTE_KEY), "full"
    )
    effect = case_when(
        (old.isNull(), "ADDED"), (new != old, "CHANGED"), otherwise="KEPT"
    )
    return joined.select(
        *ATTRIBUTE_KEY, coalesce(new, old).alias("attr_value"), effect.alias("effect")
    )


def coverage_attributes(spans: DataFrame) -> DataFrame:
    """Build global time coverage attributes from each stream's ``start_time`` and ``end_time``."""
    bounds = {
        f"time_coverage_{bound}": format_iso_timestamp(f"{bound}_time")
        for bound in ("start", "end")
    }
    return spans.dropna(subset="end_time").select(
        "table_name",
        lit(GLOBAL).alias("variable"),
        explode(literal_map(bounds)).alias("attribute", "attr_value"),
    )
