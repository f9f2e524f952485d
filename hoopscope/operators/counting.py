"""Box-score counters from counted action codes, for any key: teams, players, games or lineups."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopscope.schemas import COUNTERS

# The action codes that each counter adds up.  REB, TO, UNKNOWN and
# substitutions count toward nothing.
COUNTED_CODES = {
    "fg2m": ("2PM",), "fg2a": ("2PM", "2PA"),
    "fg3m": ("3PM",), "fg3a": ("3PM", "3PA"),
    "ftm": ("FTM",), "fta": ("FTM", "FTA"),
    "oreb": ("OREB",), "dreb": ("DREB",), "reb": ("OREB", "DREB"),
    "ast": ("AST",), "stl": ("STL",), "tov": ("TOV",), "blk": ("BLK",), "blka": ("BLKRec",),
    "fc": ("PF",), "fd": ("PFRec", "PFRecShot"),
}
POINTS = {"2PM": 2, "3PM": 3, "FTM": 1}


def counted(name: str) -> Column:
    """How much one play adds to a counter, ``pts`` included: 0 for codes that do not count."""
    code = F.col("action_code")
    if name == "pts":
        return reduce(add, (F.when(code == c, F.lit(n)).otherwise(F.lit(0)) for c, n in POINTS.items()))
    return F.when(code.isin(*COUNTED_CODES[name]), F.lit(1)).otherwise(F.lit(0))


def pir_expr(prefix: str = "", blka: bool = False) -> Column:
    """Performance index of counters named ``<prefix><counter>``.

    ``pts + reb + ast + stl + blk + fd - missed field goals - missed free
    throws - tov - fc``; the standard form also subtracts shots blocked.
    """
    def c(name: str) -> Column:
        return F.col(prefix + name)

    value = (
        c("pts") + c("reb") + c("ast") + c("stl") + c("blk") + c("fd")
        - (c("fg2a") + c("fg3a") - c("fg2m") - c("fg3m"))
        - (c("fta") - c("ftm")) - c("tov") - c("fc")
    )
    return value - c("blka") if blka else value


def box_counters(counts: DataFrame, by: list[str]) -> DataFrame:
    """The 18 counters of every key, from rows (``by``, ``action_code``, ``n``); blocked shots lower ``pir``."""
    sums = counts.groupBy(*by).agg(*[F.sum(counted(c) * F.col("n")).cast("bigint").alias(c)
                                     for c in COUNTERS if c != "pir"])
    return sums.withColumn("pir", pir_expr(blka=True).cast("bigint")).select(*by, *COUNTERS)
