"""Parse variables and attributes from a store's consolidated Zarr metadata."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode_outer,
    left,
    length,
    lit,
    map_filter,
    map_keys,
    struct,
    transform,
)

from moorline.functions import json_values
from moorline.functions.columns import evaluate_once, null_to_empty_array
from moorline.functions.sizes import array_bytes
from moorline.session import spread

ENTRIES_KEY = "metadata"
ARRAY_METADATA_SUFFIX = "/.zarray"
ATTRIBUTES_KEY = ".zattrs"
DIMS_KEY = "_ARRAY_DIMENSIONS"


@dataclass(frozen=True)
class VariableExpressions:
    """Column expressions for one element of ``variables``, so jobs decode only what they use."""

    entry: Column

    @property
    def name(self) -> Column:
        """The variable name."""
        return self.entry["name"]

    @property
    def dtype(self) -> Column:
        """The NumPy dtype string."""
        return json_values.text(self.entry["layout"], "dtype")

    @property
    def shape(self) -> Column:
        """The size of each dimension."""
        sizes = json_values.elements(self.entry["layout"], "shape")
        return transform(sizes, lambda size: json_values.integer(size))

    @property
    def dims(self) -> Column:
        """The dimension names."""
        return json_values.texts(self.entry["notes"], DIMS_KEY)

    @property
    def nbytes(self) -> Column:
        """The uncompressed size in bytes."""
        return array_bytes(self.dtype, self.shape)

    @property
    def fill_value(self) -> Column:
        """The fill value for missing data, if numeric."""
        return json_values.number(self.entry["layout"], "fill_value")

    @property
    def units(self) -> Column:
        """The unit of measurement."""
        return self.attribute("units")

    @property
    def product_id(self) -> Column:
        """The data product identifier, if any."""
        return self.attribute("data_product_identifier")

    @property
    def attributes(self) -> Column:
        """All attributes as strings, excluding the dimension names."""
        all_attributes = json_values.attributes(self.entry["notes"])
        return map_filter(all_attributes, lambda name, _: name != DIMS_KEY)

    def attribute(self, name: str) -> Column:
        """Return the named attribute as a string."""
        return json_values.attribute(self.entry["notes"], name)

    def fields(self, *names: str) -> list[Column]:
        """Return the given properties as columns aliased to their names."""
        return [getattr(self, name).alias(name) for name in names]


def parse_store_documents(stores: DataFrame) -> DataFrame:
    """Return each store with its ``axis`` and parsed ``document``, which is null if malformed."""
    parsed = json_values.with_parsed_json(
        stores, "document", json_values.parse_object("store_json")
    )
    return parsed.withColumnRenamed("bin", "axis").drop("store_json")


def has_variable(name: str) -> Column:
    """Return whether a store's ``document`` defines the variable; never null."""
    return json_values.has_member("document", ENTRIES_KEY, name + ARRAY_METADATA_SUFFIX)


def get_fill_value(name: str) -> Column:
    """Return a variable's fill value from a store's ``document``, if numeric."""
    return json_values.number(
        "document", ENTRIES_KEY, name + ARRAY_METADATA_SUFFIX, "fill_value"
    )


def _parse_variables(entries: Column) -> Column:
    def parse_variable(key: Column) -> Column:
        name = left(key, length(key) - len(ARRAY_METADATA_SUFFIX))
        attributes = entries[concat(name, lit(f"/{ATTRIBUTES_KEY}"))]
        return struct(
            name.alias("name"), entries[key].alias("layout"), attributes.alias("notes")
        )

    array_keys = F.filter(
        map_keys(entries), lambda key: key.endswith(ARRAY_METADATA_SUFFIX)
    )
    return null_to_empty_array(transform(array_keys, parse_variable))


def parse_store_metadata(stores: DataFrame) -> DataFrame:
    """Add global ``attributes`` and ``variables`` to the output of ``parse_store_documents``."""
    metadata_columns = {
        "attributes": json_values.attributes("document", ENTRIES_KEY, ATTRIBUTES_KEY),
        "variables": evaluate_once(
            json_values.members("document", ENTRIES_KEY), _parse_variables
        ),
    }
    return parse_store_documents(spread(stores, "table_name")).withColumns(
        metadata_columns
    )


def get_readable_stores(stores: DataFrame) -> DataFrame:
    """Return the rows of ``parse_store_metadata`` whose document is a valid JSON object."""
    return parse_store_metadata(stores).filter(col("document").isNotNull())


def get_unreadable_stores(stores: DataFrame) -> DataFrame:
    """Return the names of stores whose document is truncated or otherwise malformed."""
    return (
        parse_store_documents(stores)
        .filter(col("document").isNull())
        .select("table_name")
    )


def explode_store_variables(stores: DataFrame, *fields: str) -> DataFrame:
    """Return one row per store variable, with its name and given ``VariableExpressions`` fields."""
    # Use explode_outer so the optimizer does not evaluate the array again for a size filter.
    exploded = parse_store_metadata(stores).select(
        "table_name", explode_outer("variables").alias("variable")
    )
    variable = col("variable")
    return exploded.filter(variable.isNotNull()).select(
        "table_name", *VariableExpressions(variable).fields("name", *fields)
    )
