"""Strict JSON parsing that requires the input to be exactly one object.

Spark's JSON parsers ignore everything after the first value, so they accept concatenated objects
and trailing garbage. To detect these, the input is wrapped in an array between two sentinel objects
that contain its hash. Finding both sentinels at the expected indexes confirms, in the same pass,
that the input was a single value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def _hash(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def parse_wrapped_json(text: Column, fields_ddl: str) -> Column:
    """Wrap JSON in sentinels and parse it with ``fields_ddl``; see :func:`extract_single_object`."""
    sentinel = F.concat(F.lit('{"_seal":"'), _hash(text), F.lit('"}'))
    document = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    schema = f"items ARRAY<STRUCT<{fields_ddl}, _seal STRING>>, broken STRING"
    return F.from_json(document, schema, _STRICT_JSON_OPTIONS)


def extract_single_object(parsed: Column, text: Column) -> Column:
    """Extract the object from a :func:`parse_wrapped_json` result.

    Return null unless ``text`` was exactly one object matching the schema.
    """
    items = parsed["items"]
    expected_hash = _hash(text)
    sentinels_match = (F.get(items, 0)["_seal"] == expected_hash) & (
        F.get(items, 2)["_seal"] == expected_hash
    )
    return F.when(parsed["broken"].isNull() & sentinels_match, F.get(items, 1))


def is_missing_or_null(field: Column) -> Column:
    """Check whether a ``VARIANT`` field is missing or JSON null."""
    return field.isNull() | F.is_variant_null(field)


def get_typed_value(field: Column, data_type: str) -> Column:
    """Return a ``VARIANT`` field's value if its type is ``data_type``, otherwise null.

    ``STRING`` matches JSON strings; ``BIGINT`` matches 64-bit numbers with no fraction or exponent.
    """
    return F.when(F.schema_of_variant(field) == data_type, field.cast(data_type))
