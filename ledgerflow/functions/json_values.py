"""Reading JSON feed values with their JSON kind, using Spark's VARIANT type.

``try_parse_json`` keeps the difference between ``42`` and ``"42"`` that a
string-typed schema would lose, and runs inside the JVM, so field checks stay
in whole-stage code with no Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional sign, digits, optional point and digits.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Timestamp text of exactly the form yyyy-MM-dd HH:mm:ss.
TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse(text: Column) -> Column:
    """Variant of the text, or null when it is not valid JSON."""
    return F.try_parse_json(text)


def kind(v: Column) -> Column:
    """The JSON kind of a variant: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, OBJECT<..>, ARRAY<..>, VOID."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def field(v: Column, name: str) -> Column:
    """The variant at key ``name`` (exact case), or null when absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def is_missing(f: Column) -> Column:
    """Absent key or explicit JSON null."""
    return f.isNull() | F.is_variant_null(f)


def as_text(f: Column) -> Column:
    return F.try_variant_get(f, "$", "string")


def is_string(f: Column) -> Column:
    return kind(f) == "STRING"


def int_value(f: Column) -> Column:
    """An int when the value is a JSON integer that fits in 32 bits, else null."""
    return F.when(kind(f) == "BIGINT", F.try_variant_get(f, "$", "int"))


def bigint_value(f: Column) -> Column:
    """A bigint when the value is a JSON integer that fits in 64 bits, else null."""
    return F.when(kind(f) == "BIGINT", F.try_variant_get(f, "$", "bigint"))


def is_number(f: Column) -> Column:
    k = kind(f)
    return (k == "BIGINT") | (k == "DOUBLE") | (k == "FLOAT") | k.startswith("DECIMAL")


def money_value(f: Column) -> Column:
    """A double from a JSON number or from plain decimal text, else null."""
    text = as_text(f)
    return (F.when(is_number(f), F.try_variant_get(f, "$", "double"))
             .when(is_string(f) & text.rlike(DECIMAL_TEXT), text.try_cast("double")))


def money_decimal(f: Column, precision: int = 10, scale: int = 2) -> Column:
    """A decimal rounded half-up to ``scale`` from a number or decimal text; null when it does not fit."""
    text = as_text(f)
    wide = (F.when(is_number(f), F.try_variant_get(f, "$", "decimal(38,18)"))
             .when(is_string(f) & text.rlike(DECIMAL_TEXT), text.try_cast("decimal(38,18)")))
    return F.round(wide, scale).try_cast(f"decimal({precision},{scale})")


def time_value(f: Column) -> Column:
    """A wall-clock timestamp from text ``yyyy-MM-dd HH:mm:ss`` naming a real instant, else null."""
    text = as_text(f)
    return F.when(is_string(f) & text.rlike(TIME_TEXT), text.try_cast("timestamp_ntz"))
