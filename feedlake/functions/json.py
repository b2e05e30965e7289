"""Typed reads from JSON payloads held as VARIANT.

The API bodies are loosely typed: any field may be absent, JSON null, or of
the wrong type, and the cleaning rules treat each case differently. A plain
variant cast turns the number 5 into the text '5', so every read first asks
for the JSON type of the value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(payload: Column) -> Column:
    """Parse JSON text to VARIANT; null when it doesn't start with a valid value.

    Spark's parser ignores what follows the first value, so this is for text whose ``shape`` is known."""
    return F.try_parse_json(payload)


def parse_whole(payload: Column) -> Column:
    """Parse JSON text to VARIANT; null when the text, taken as a whole, is not valid JSON.

    As a member of an array with another one behind it, the text must end where its value does."""
    framed = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("\n,0]")))
    alone = F.try_variant_get(framed, "$[2]", "variant").isNull() & (F.try_variant_get(framed, "$[1]", "int") == 0)
    return F.when(alone, F.try_variant_get(framed, "$[0]", "variant"))


def shape(payload: Column) -> Column:
    """JSON type of a whole body: 'missing', 'invalid', 'null', 'object',
    'array', 'string', 'number' or 'boolean'.

    Valid JSON text is typed by its first non-blank character, which avoids
    walking large objects just to learn that they are objects.
    """
    first = F.regexp_extract(payload, r"^[ \t\n\r]*(.)", 1)
    return (
        F.when(payload.isNull(), F.lit("missing"))
        .when(parse_whole(payload).isNull(), F.lit("invalid"))
        .when(first == "{", F.lit("object"))
        .when(first == "[", F.lit("array"))
        .when(first == '"', F.lit("string"))
        .when(first == "n", F.lit("null"))
        .when(first.isin("t", "f"), F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def field_type(v: Column, path: str) -> Column:
    """Type name of a field: SQL null when absent, 'VOID' for JSON null, else
    'STRING', 'BIGINT', 'DECIMAL(p,s)', 'DOUBLE', 'BOOLEAN', 'ARRAY<..>' or
    'OBJECT<..>'."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def is_present(v: Column, path: str) -> Column:
    """The field exists and is not JSON null."""
    t = field_type(v, path)
    return t.isNotNull() & (t != "VOID")


def is_integer(v: Column, path: str) -> Column:
    """The field is a JSON integer; true and false count, as Python's bool is an int."""
    return F.coalesce(field_type(v, path).isin("BIGINT", "BOOLEAN"), F.lit(False))


def string_field(v: Column, path: str) -> Column:
    """The field's text when it is a JSON string, else null."""
    return F.when(field_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def text_of(v: Column, path: str) -> Column:
    """The field rendered as text (numbers as digits); null when absent or JSON null."""
    return F.try_variant_get(v, path, "string")


def lenient_long(v: Column, path: str) -> Column:
    """Python ``int(value)`` on a field: numbers truncate, true/false give 1/0,
    digit strings with outer blanks parse; anything else is null."""
    return F.try_variant_get(v, path, "bigint")


def lenient_int(v: Column, path: str) -> Column:
    """As ``lenient_long`` but within the 32-bit range of the warehouse columns."""
    return F.try_variant_get(v, path, "int")


def integer_elements(v: Column, path: str) -> Column:
    """The JSON-integer elements of an array field as bigint, in order; empty
    when the field is not an array."""
    items = F.try_variant_get(v, path, "array<variant>")
    kept = F.filter(F.coalesce(items, F.array()), lambda e: F.schema_of_variant(e).isin("BIGINT", "BOOLEAN"))
    return F.transform(kept, lambda e: F.try_variant_get(e, "$", "bigint"))
