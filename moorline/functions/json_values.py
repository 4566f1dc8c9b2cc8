"""Strictly typed JSON parsing and accessors built on Spark's variant type.

Upstream services return truncated bodies, HTML and fields of the wrong type. ``from_json`` would
return partial results and coerce numbers to strings; these helpers return null in both cases.
Accessors take a variant and a path of field names. An empty path selects the variant itself.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    create_map,
    from_json,
    lit,
    map_filter,
    map_zip_with,
    octet_length,
    raise_error,
    regexp_replace,
    schema_of_variant,
    transform,
    transform_values,
    try_variant_get,
    when,
)

from moorline.functions.columns import (
    ColumnOrName,
    as_column,
    evaluate_once,
    case_when,
    with_column_evaluated_once,
)

_PARSER_OPTIONS = {
    "maxStringLen": str(2**31 - 1),
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_SAFE_VARIANT_BYTES = 32 * 1024**2
_END_SENTINEL = "end of the moorline document"
_LAST_BRACE = r"\}[ \t\r\n]*\z"
_EMPTY_OBJECT = r"\A[ \t\r\n]*\{[ \t\r\n]*" + _LAST_BRACE
_INTEGRAL_DECIMAL_TYPE = r"\ADECIMAL\((\d|1[0-8]),0\)"


def with_parsed_json(df: DataFrame, name: str, parsed: Column) -> DataFrame:
    """Add the result of ``parse`` or ``parse_object`` as a column.

    Also sets the session config that Spark needs to accept duplicate JSON keys (last value wins).
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return with_column_evaluated_once(df, name, parsed)


def _to_variant(json_text: Column) -> Column:
    """Parse JSON as a variant. On failure, raise if the input may be too large, else return null."""
    size_error = raise_error("a JSON document is too large to be parsed")
    fallback = when(octet_length(json_text) > _SAFE_VARIANT_BYTES, size_error)
    return coalesce(from_json(json_text, "variant", _PARSER_OPTIONS), fallback)


def parse(json_text: ColumnOrName) -> Column:
    """Parse JSON as a variant, returning null unless the entire input is valid.

    Spark's parser ignores trailing content after the first value, so the input is wrapped in an
    array whose second element must be a known sentinel.
    """
    wrapped = _to_variant(concat(lit("["), json_text, lit(f',"{_END_SENTINEL}"]')))
    return evaluate_once(
        wrapped,
        lambda pair: when(
            try_variant_get(pair, "$[1]", "string") == _END_SENTINEL,
            try_variant_get(pair, "$[0]", "variant"),
        ),
    )


def parse_object(json_text: ColumnOrName) -> Column:
    """Like ``parse``, for large documents accessed by field name. Return null for non-objects.

    The sentinel is appended as the last field, which avoids copying the document out of an array.
    """
    suffix = f'"{_END_SENTINEL}":0}}'
    with_sentinel = case_when(
        (as_column(json_text).rlike(_EMPTY_OBJECT), "{" + suffix),
        otherwise=regexp_replace(json_text, _LAST_BRACE, "," + suffix),
    )
    parsed = _to_variant(with_sentinel)
    return evaluate_once(
        parsed, lambda document: when(has_member(document, _END_SENTINEL), document)
    )


def _get(value: ColumnOrName, names: tuple[str, ...], sql_type: str) -> Column:
    return try_variant_get(
        value, "$" + "".join(f"['{name}']" for name in names), sql_type
    )


def _type_of(value: ColumnOrName, names: tuple[str, ...]) -> Column:
    return schema_of_variant(
        _get(value, names, "variant") if names else as_column(value)
    )


def _get_if_type(value: ColumnOrName, names: tuple[str, ...], sql_type: str) -> Column:
    return when(_type_of(value, names) == sql_type, _get(value, names, sql_type))


def has_member(value: ColumnOrName, *names: str) -> Column:
    """Return whether the field path exists, even if its value is JSON null."""
    return _get(value, names, "variant").isNotNull()


def members(value: ColumnOrName, *names: str) -> Column:
    """Extract a JSON object as a map of variants, or null for any other type."""
    return _get(value, names, "map<string,variant>")


def top_level_members(document: ColumnOrName) -> Column:
    """Return the ``members`` of a ``parse_object`` result, excluding the sentinel."""
    return map_filter(members(document), lambda key, _: key != _END_SENTINEL)


def elements(value: ColumnOrName, *names: str) -> Column:
    """Extract a JSON array as an array of variants, or null for any other type."""
    return _get(value, names, "array<variant>")


def text(value: ColumnOrName, *names: str) -> Column:
    """Extract a JSON string, or null for any other type."""
    return _get_if_type(value, names, "STRING")


def texts(value: ColumnOrName, *names: str) -> Column:
    """Extract a JSON array of strings, replacing non-string elements with null."""
    return transform(elements(value, *names), lambda element: text(element))


def integer(value: ColumnOrName, *names: str) -> Column:
    """Extract a JSON integer of up to 64 bits, or null for any other value."""
    return _get_if_type(value, names, "BIGINT")


def boolean(value: ColumnOrName, *names: str) -> Column:
    """Extract a JSON boolean, or null for any other type."""
    return _get_if_type(value, names, "BOOLEAN")


def number(value: ColumnOrName, *names: str) -> Column:
    """Extract a JSON number as a double, or null for any other type."""
    is_number = _type_of(value, names).rlike(r"\A(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, _get(value, names, "double"))


def plain_text(value: ColumnOrName, *names: str) -> Column:
    """Return strings unchanged, JSON null as null, and any other value serialized as JSON."""
    as_text = _get(value, names, "string")
    # A variant renders 3.0 as 3, but its type still distinguishes it from an integer.
    is_integral_decimal = _type_of(value, names).rlike(_INTEGRAL_DECIMAL_TYPE)
    return case_when(
        (is_integral_decimal, concat(as_text, lit(".0"))), otherwise=as_text
    )


def members_as_text(json_text: ColumnOrName, value: ColumnOrName) -> Column:
    """Return each field's ``plain_text``, given an object's ``json_text`` and parsed ``value``.

    Nested values are read from the raw JSON because a variant would reorder their fields.
    """

    def format_field(_: Column, parsed: Column, raw: Column) -> Column:
        # Spark rewrites long decimals in scientific notation.
        return when(raw.rlike(r"\A[-\d.]+E"), plain_text(parsed)).otherwise(raw)

    raw_fields = from_json(json_text, "map<string,string>", _PARSER_OPTIONS)
    return map_zip_with(members(value), raw_fields, format_field)


def attribute(value: ColumnOrName, *names: str) -> Column:
    """Format an attribute like ``plain_text``, but join array elements with commas."""
    items = transform(elements(value, *names), lambda element: plain_text(element))
    return coalesce(array_join(items, ","), plain_text(value, *names))


def attributes(value: ColumnOrName, *names: str) -> Column:
    """Extract an object's non-null attributes as a string map, or an empty map for non-objects."""
    as_text = transform_values(
        members(value, *names), lambda _, entry: attribute(entry)
    )
    non_null = map_filter(as_text, lambda _, entry: entry.isNotNull())
    return coalesce(non_null, create_map())
