"""Typed access to JSON text with JSON-type checks.

Messages are parsed once with ``from_json`` into a struct whose fields are
``variant``: the parser keeps each value's JSON type, so "a JSON integer"
and "a JSON string" can be told apart from ``"7"`` or ``7.0`` without any
per-row Python. Text that is not a JSON object gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse_object(text: Column, fields: list[str], finite: bool = False) -> Column:
    """Parse ``text`` as one JSON object and nothing else, with the named top-level fields as variants; null otherwise.

    ``from_json`` alone ignores what follows the object. So the text is parsed as the first
    of an array's two elements, which only a complete object can be. Other
    keys are ignored and may repeat. ``NaN`` and ``Infinity`` count as values, since producers write them for
    numbers that are not finite; fields that need a finite number read null. With ``finite`` such text is no object.
    """
    schema = "array<struct<" + ", ".join(f"`{f}`: variant" for f in fields) + ">>"
    both = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), schema, {
        "allowSingleQuotes": "false", "allowNonNumericNumbers": str(not finite).lower()})
    return F.when(F.size(both) == 2, F.get(both, F.lit(0)))


def is_object(parsed: Column) -> Column:
    """True when the parse produced an object (not bad JSON, an array, a scalar or null)."""
    return parsed.isNotNull()


def kind(v: Column) -> Column:
    """JSON type of a variant value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, OBJECT<..>, ARRAY<..>, VOID."""
    return F.schema_of_variant(v)


def field(v: Column, name: str) -> Column:
    """Member ``name`` of a variant object, as a variant (null if absent or not an object)."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def as_string(v: Column) -> Column:
    """The text of a JSON string; null for any other JSON type."""
    return F.when(kind(v) == "STRING", F.variant_get(v, "$", "string"))


def as_int(v: Column, spark_type: str = "bigint") -> Column:
    """A JSON integer (no fraction, no quotes) as ``spark_type``; null otherwise."""
    return F.when(kind(v).isin(*_INTEGER_KINDS), F.try_variant_get(v, "$", spark_type))


def as_finite_number(v: Column) -> Column:
    """A finite JSON number as double; null for NaN, infinities, text and other types."""
    k = kind(v)
    numeric = k.isin(*_INTEGER_KINDS) | k.startswith("DECIMAL") | k.isin("DOUBLE", "FLOAT")
    d = F.try_variant_get(v, "$", "double")
    return F.when(numeric & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def as_number(v: Column) -> Column:
    """Any JSON number (integer, fraction, exponent, NaN or infinity) as double; null otherwise."""
    k = kind(v)
    numeric = k.isin(*_INTEGER_KINDS) | k.startswith("DECIMAL") | k.isin("DOUBLE", "FLOAT")
    return F.when(numeric, F.try_variant_get(v, "$", "double"))


def is_array(v: Column) -> Column:
    return kind(v).startswith("ARRAY")


def clean_text(value: Column) -> Column:
    """Drop one leading byte-order mark and the white space around a payload."""
    no_bom = F.regexp_replace(value, "^﻿", "")
    return F.regexp_replace(no_bom, r"^[ \t\r\n]+|[ \t\r\n]+$", "")
