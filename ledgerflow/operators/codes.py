"""Stored codes and cities that differ from the producer's lists, which dashboards and filters therefore miss."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The producer's values per table and column.
STANDARD_VALUES = {
    "bank_transactions": {
        "status": ["COMPLETED", "PENDING", "FLAGGED", "PROCESSING", "AUTHORIZED"],
        "location": ["Singapore", "Kuala Lumpur", "Jakarta", "Bangkok", "Manila"]},
    "bank_customers": {"risk_profile": ["LOW", "MEDIUM", "HIGH"]},
    "bank_merchants": {
        "category": ["RETAIL", "GROCERY", "ENTERTAINMENT", "ONLINE_MKT", "LUXURY_GOODS", "GAMING"],
        "risk_level": ["LOW", "HIGH"],
        "city": ["Singapore", "Kuala Lumpur", "Jakarta", "Bangkok"]},
    "bank_accounts": {
        "account_type": ["SAVINGS", "CHECKING", "CREDIT"],
        "currency": ["SGD", "USD", "MYR"],
        "status": ["ACTIVE", "INACTIVE", "DORMANT", "FROZEN"]},
}

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def comparable(value: Column) -> Column:
    """Outer spaces removed, runs of spaces or underscores as one space, A to Z in lower case."""
    return F.translate(F.regexp_replace(F.trim(value), "[ _]+", " "), UPPER, LOWER)


def nonstandard_codes(tables: dict[str, DataFrame]) -> DataFrame:
    """Each non-standard value per table and column: its rows, and the standard value probably meant.

    Every table is read once; its columns are counted in one aggregate over (column, value).
    """
    parts = []
    for table, columns in STANDARD_VALUES.items():
        odd = F.array_compact(F.array(*[
            F.when(~F.col(c).isin(values), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("stored_value")))
            for c, values in columns.items()]))
        parts.append(tables[table].select(F.inline(odd)).groupBy("column_name", "stored_value")
                     .agg(F.count("*").alias("row_count")).withColumn("table_name", F.lit(table)))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    meant = F.create_map(*chain.from_iterable(
        (F.concat(F.lit(f"{t}.{c}."), comparable(F.lit(v))), F.lit(v))
        for t, columns in STANDARD_VALUES.items() for c, values in columns.items() for v in values))
    place = F.concat("table_name", F.lit("."), "column_name", F.lit("."), comparable(F.col("stored_value")))
    return found.select("table_name", "column_name", "stored_value", "row_count",
                        F.try_element_at(meant, place).alias("standard_value"))


_STANDARD_ROWS = ", ".join(f"('{t}', '{c}', '{v}')" for t, columns in STANDARD_VALUES.items()
                           for c, values in columns.items() for v in values)
_STORED_ROWS = " UNION ALL ".join(f"SELECT '{t}' AS t, '{c}' AS c, {c} AS v FROM {t}"
                                  for t, columns in STANDARD_VALUES.items() for c in columns)

NONSTANDARD_CODES_SQL = f"""
WITH s(t, c, v) AS (VALUES {_STANDARD_ROWS}),
stored AS (SELECT t, c, v, count(*) AS n FROM ({_STORED_ROWS}) WHERE v IS NOT NULL GROUP BY t, c, v)
SELECT stored.t AS table_name, stored.c AS column_name, stored.v AS stored_value,
       CAST(stored.n AS BIGINT) AS row_count, s.v AS standard_value
FROM stored LEFT JOIN s ON s.t = stored.t AND s.c = stored.c
  AND translate(regexp_replace(trim(s.v, ' '), '[ _]+', ' ', 'g'), '{UPPER}', '{LOWER}')
    = translate(regexp_replace(trim(stored.v, ' '), '[ _]+', ' ', 'g'), '{UPPER}', '{LOWER}')
WHERE NOT EXISTS (SELECT 1 FROM s x WHERE x.t = stored.t AND x.c = stored.c AND x.v = stored.v)
"""
