"""Strict JSON parsing into Spark variants, and typed reads of variant fields.

Spark's ``try_parse_json`` rejects single quotes, truncation and empty text but
tolerates text after the first value. A text is accepted here only when it is
exactly one JSON object: it must parse as the value of an object and also be the
only element of an array, which fails for any trailing text. Elements are counted
without building their values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.text import strip_ws

# A plain decimal number written as text: optional minus, digits, optional '.' and digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"

# Holds quantities, prices and amounts of order lines; a product of two such numbers fits a decimal too.
NUMBER = "decimal(24,9)"

# Holds larger numbers, to six decimals.
LARGE_NUMBER = "decimal(38,6)"

NUMERIC_VARIANT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def strict_object(text: Column) -> Column:
    """Variant of ``text`` when it is exactly one JSON object, else null."""
    t = strip_ws(text)
    alone = t.startswith("{") & (F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1)
    as_value = F.when(alone, F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit("}"))))
    return F.variant_get(as_value, "$.v", "variant")


def field(obj: Column, name: str) -> Column:
    """Variant value of a top-level field; SQL null when absent."""
    return F.variant_get(obj, f"$.{name}", "variant")


def text_field(obj: Column, name: str) -> Column:
    """Field as text: strings as given, numbers and literals as their JSON text."""
    return F.variant_get(obj, f"$.{name}", "string")


def is_json_null(v: Column) -> Column:
    """True when the variant is absent or a JSON null."""
    return v.isNull() | F.is_variant_null(v)


def is_number(v: Column) -> Column:
    """Whether a variant is a JSON number, or a string holding a plain decimal, of any size."""
    kind = F.schema_of_variant(v)
    text = (kind == "STRING") & F.variant_get(v, "$", "string").rlike(PLAIN_DECIMAL)
    return F.coalesce(text | kind.isin(*NUMERIC_VARIANT_TYPES) | kind.startswith("DECIMAL"), F.lit(False))


def json_number(v: Column, dtype: str = NUMBER) -> Column:
    """Value of a variant that ``is_number``; null for others and for numbers that ``dtype`` can't hold."""
    return F.when(is_number(v), F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string").try_cast(
        dtype)).otherwise(F.try_variant_get(v, "$", dtype)))


def is_large(v: Column) -> Column:
    """Whether a variant is a number beyond the range of ``NUMBER``."""
    return is_number(v) & json_number(v).isNull()


def number_key(v: Column) -> Column:
    """Text that is the same for numerically equal variants; null for those that aren't numbers."""
    return F.coalesce(*[json_number(v, t).cast("string") for t in (NUMBER, LARGE_NUMBER, "double")])


def number_variant(value: Column) -> Column:
    """A decimal column as a JSON-number variant (null stays SQL null)."""
    return F.when(value.isNotNull(), F.parse_json(value.cast("string")))


def computed_once(df, **columns: Column):
    """Add columns that are evaluated exactly once per row.

    Catalyst substitutes a projected expression into every consumer (later
    projections and filters pushed below the projection), so an expensive
    expression such as a JSON parse would run once per use. Producing the
    values through a generator turns them into real attributes that
    downstream operators read instead of recomputing.
    """
    row = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(row)))
