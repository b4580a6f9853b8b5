"""PII masks as native column expressions (code-point based, codegen friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MASK = "****"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def mask_last4(col: Column | str) -> Column:
    """Replace the last four characters with ``****``.

    Values shorter than four characters, empty text and null pass unchanged.
    Length is counted in Unicode code points; blanks and line breaks count.
    """
    c = _col(col)
    n = F.length(c)
    return F.when(n >= 4, F.concat(F.left(c, n - 4), F.lit(MASK))).otherwise(c)


def show_last4(col: Column | str, strict: bool = False) -> Column:
    """Show only the last four characters; every earlier character becomes ``x``.

    Shorter values pass unchanged unless ``strict``, which turns them into all
    ``x``.  Works by position, so any script is hidden.
    """
    c = _col(col)
    n = F.length(c)
    shown = F.concat(F.repeat(F.lit("x"), n - 4), F.right(c, F.lit(4)))
    short = F.repeat(F.lit("x"), n) if strict else c
    return F.when(n >= 4, shown).otherwise(short)
