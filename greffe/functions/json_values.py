"""Parse untrusted JSON bodies and sanitise nested values for JSON output."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(body: Column | str, fields: str) -> Column:
    """Parse ``fields`` from a body that is exactly one valid JSON object; return null otherwise.

    Spark stops parsing after the first complete value and returns partial results for truncated input. The
    body is therefore wrapped in an envelope whose last field is only reached if the body is complete and has
    no trailing content. Trailing members would be parsed as envelope fields, so the body must also parse as the
    only element of an array. A field that doesn't match its declared type is null.
    """
    is_single_value = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    wrapped = F.when(
        is_single_value, F.concat(F.lit('{"body":'), body, F.lit(',"intact":true}'))
    )
    envelope = F.from_json(
        wrapped, f"body struct<{fields}>, intact boolean", _STRICT_JSON_OPTIONS
    )
    return F.get(F.filter(F.array(envelope), lambda parsed: parsed["intact"]), 0)[
        "body"
    ]


def extract_text_fields(element: Column | str, *names: str) -> Column:
    """Extract the named fields of a JSON array element as strings; all are null if it is not an object."""
    return F.from_json(
        element, ", ".join(f"{name} string" for name in names), _STRICT_JSON_OPTIONS
    )


def nullify_non_finite(value: Column, dtype: DataType) -> Column:
    """Recursively replace NaN and infinity with null, since JSON can't represent them."""
    if isinstance(dtype, (DoubleType, FloatType)):
        # Spark orders NaN above infinity, so one comparison rules out both.
        return F.when(F.abs(value) < float("inf"), value)
    if isinstance(dtype, ArrayType):
        return F.transform(
            value, lambda element: nullify_non_finite(element, dtype.elementType)
        )
    if isinstance(dtype, MapType):
        return F.transform_values(
            value, lambda _, map_value: nullify_non_finite(map_value, dtype.valueType)
        )
    if isinstance(dtype, StructType):
        fields = [
            nullify_non_finite(value[field.name], field.dataType).alias(field.name)
            for field in dtype
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value
