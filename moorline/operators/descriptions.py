"""Update the store metadata documents used to build the catalogs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    get,
    is_variant_null,
    lit,
    map_filter,
    map_from_entries,
    map_zip_with,
    struct,
    to_json,
    to_variant_object,
    transform,
    when,
)

from moorline.functions import json_values
from moorline.functions.columns import case_when, literal_map, null_to_zero, merge_maps
from moorline.operators.attributes import GLOBAL
from moorline.operators.lookups import join_lookup
from moorline.sources.store_metadata import (
    ATTRIBUTES_KEY,
    DIMS_KEY,
    ENTRIES_KEY,
    ARRAY_METADATA_SUFFIX,
    parse_store_documents,
)

LAYOUT_FIELDS = ("dtype", "shape", "dims", "fill_value")


def with_actual_shapes(variables: DataFrame, sizes: DataFrame) -> DataFrame:
    """Set the size of each variable's time dimension to its store's ``row_count``.

    Other dimensions are unchanged. Unknown sizes default to the length of the store's ``bin`` axis.
    """

    def get_dim_size(dim: Column, index: Column) -> Column:
        non_time_size = coalesce(get("shape", index), "axis_size")
        return when(dim == "time", null_to_zero("row_count")).otherwise(non_time_size)

    sizes = sizes.select(
        "table_name", "row_count", array_size("bin").alias("axis_size")
    )
    return (
        join_lookup(variables, sizes, ["table_name"], "left")
        .withColumn("shape", coalesce(transform("dims", get_dim_size), "shape"))
        .select(*variables.columns)
    )


def _collect_map(key: str, value: str) -> Column:
    return map_from_entries(collect_list(struct(key, value)))


def layout_entries(variables: DataFrame) -> DataFrame:
    """Build a metadata ``key`` and ``entry`` for each variable's dtype, shape and fill value."""
    return variables.select(
        "table_name",
        concat("name", lit(ARRAY_METADATA_SUFFIX)).alias("key"),
        to_variant_object(struct("dtype", "shape", "fill_value")).alias("entry"),
    )


def attribute_entries(variables: DataFrame, attributes: DataFrame) -> DataFrame:
    """Build a ``key`` and ``entry`` for the dims and attributes of each store and variable."""
    dims = variables.select(
        "table_name", "name", lit(DIMS_KEY), col("dims").cast("variant")
    )
    attribute_values = attributes.filter(col("attribute") != DIMS_KEY).select(
        "table_name", "variable", "attribute", col("attr_value").cast("variant")
    )
    key_prefix = when(col("variable") != GLOBAL, col("variable"))
    return (
        attribute_values.union(dims)
        .filter(col("attr_value").isNotNull())
        .groupBy(
            "table_name", concat_ws("/", key_prefix, lit(ATTRIBUTES_KEY)).alias("key")
        )
        .agg(to_variant_object(_collect_map("attribute", "attr_value")).alias("entry"))
    )


def _merge_entry(key: Column, old: Column, new: Column) -> Column:
    """Merge two entries, updating only an existing layout's shape or the attributes that differ."""

    def merge_field(name: Column, old_value: Column, new_value: Column) -> Column:
        differs = ~json_values.attribute(old_value).eqNullSafe(
            json_values.attribute(new_value)
        )
        should_update = when(
            key.endswith(ARRAY_METADATA_SUFFIX), name == "shape"
        ).otherwise(differs)
        return coalesce(
            when(should_update & ~is_variant_null(new_value), new_value), old_value
        )

    fields = map_zip_with(
        json_values.members(old), json_values.members(new), merge_field
    )
    merged = to_variant_object(map_filter(fields, lambda _, value: value.isNotNull()))
    return case_when(
        (old.isNull(), new), (new.isNull(), old), otherwise=coalesce(merged, old)
    )


def consolidate_metadata(stores: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert ``entries`` into their streams' metadata documents, returned as ``store_json``.

    Fields that the entries do not update are preserved.
    """
    updates = entries.groupBy("table_name").agg(
        _collect_map("key", "entry").alias("given")
    )
    empty_map = create_map().cast("map<string,variant>")
    existing_entries = coalesce(json_values.members("document", ENTRIES_KEY), empty_map)
    merged_entries = to_variant_object(
        map_zip_with(existing_entries, "given", _merge_entry)
    )
    top_level = coalesce(json_values.top_level_members("document"), empty_map)
    document = merge_maps(top_level, literal_map({ENTRIES_KEY: merged_entries}))
    return updates.join(parse_store_documents(stores), "table_name", "left").select(
        "table_name", to_json(document).alias("store_json")
    )
