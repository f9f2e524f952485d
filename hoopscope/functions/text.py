"""Text, number and duration expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def strip_ws(col: Column) -> Column:
    """Remove white space, newlines included, at both ends (``trim`` keeps newlines)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def parse_int(col: Column) -> Column:
    """Integer text with an optional sign to BIGINT; anything else is NULL."""
    return F.when(col.rlike(INTEGER_TEXT), col.try_cast("bigint"))


def minutes_mmss(col: Column) -> Column:
    """Team minutes: exactly ``digits:two digits`` to M + S/60, else NULL."""
    ok = col.rlike(r"^[0-9]+:[0-9]{2}\z")
    parts = F.split(col, ":")
    return F.when(
        ok,
        F.get(parts, 0).try_cast("double") + F.get(parts, 1).try_cast("double") / F.lit(60.0),
    )


def minutes_base60(col: Column) -> Column:
    """Player minutes: ``:``-separated integer parts read in base 60, last part seconds.

    ``336:09`` gives 336.15 and ``1:02:30`` gives 62.5.  A non-integer part or
    NULL gives NULL.
    """
    parts = F.split(col, ":")
    all_int = F.forall(parts, lambda p: p.rlike(INTEGER_TEXT))
    seconds = F.aggregate(
        parts, F.lit(0.0).cast("double"),
        lambda acc, p: acc * F.lit(60.0) + p.try_cast("double"),
    )
    return F.when(all_int, seconds / F.lit(60.0))


def round_half_even(col: Column, digits: int) -> Column:
    """Round as NumPy does: half to even of ``x * 10^d`` in double arithmetic."""
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def ratio(num: Column, den: Column) -> Column:
    """Division giving NULL instead of an error or infinity when den is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))
