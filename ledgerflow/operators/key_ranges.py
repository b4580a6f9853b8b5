"""Even ranges of any ordered column, text included, from a bounded sample of its values."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES_PER_RANGE = 256


def cut_points(df: DataFrame, column: str, parts: int) -> list:
    """At most ``parts - 1`` values that divide the rows into even ranges; each is the first value of a range.

    The sample is the values with the smallest hashes, so it repeats, and it is the
    whole column where that is small.  A range misses its share by more than half in
    less than one case of a billion.
    """
    values = df.where(F.col(column).isNotNull()).select(column)
    drawn = sorted(r[0] for r in values.orderBy(F.xxhash64(column), column).limit(parts * SAMPLES_PER_RANGE).collect())
    cuts = [drawn[len(drawn) * i // parts] for i in range(1, parts) if drawn]
    return sorted({c for c in cuts if c > drawn[0]})


def key_ranges(df: DataFrame, column: str, parts: int) -> list[tuple]:
    """Disjoint ranges (first value, first value of the next range) that together hold every value; None is open."""
    cuts = cut_points(df, column, parts)
    return list(zip([None, *cuts], [*cuts, None]))


def in_range(column: str, start, end) -> Column:
    conditions = ([F.col(column) >= F.lit(start)] if start is not None else []) + ([F.col(column) < F.lit(end)] if end is not None else [])
    return functools.reduce(lambda a, b: a & b, conditions, F.lit(True))


def range_sql(column: str, start: str | None, end: str | None) -> str:
    """The condition of a range of text keys, for a database to evaluate."""
    def quoted(text: str) -> str:
        return "'" + text.replace("'", "''") + "'"

    conditions = ([f"{column} >= {quoted(start)}"] if start is not None else []) + ([f"{column} < {quoted(end)}"] if end is not None else [])
    return " AND ".join(conditions) or "1 = 1"


def range_number(column: str, cuts: list) -> Column:
    """The number of the range of ``cuts`` that a value falls in, from 0; nulls are in the first."""
    return functools.reduce(lambda a, b: a + b, [F.coalesce(F.col(column) >= F.lit(c), F.lit(False)).cast("int") for c in cuts], F.lit(0))


def closeness(df: DataFrame, columns: list[str], bits: int = 4) -> Column:
    """A sort key that keeps rows near each other that are near in all ``columns``.

    Every column is cut into up to ``2**bits`` even ranges, whose numbers are interleaved
    bit by bit (a Z-order curve).  Files sorted by it can be skipped by a filter on any of them.
    """
    numbers = [range_number(c, cut_points(df, c, 1 << bits)) for c in columns]
    key = F.lit(0)
    for bit in range(bits):
        for at, number in enumerate(numbers):
            key = key.bitwiseOR(F.shiftleft(F.shiftright(number, bit).bitwiseAND(1), bit * len(columns) + at))
    return key
