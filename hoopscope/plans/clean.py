"""From raw play rows to clean plays, for every game in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopscope.operators.lineups import track_lineups
from hoopscope.operators.plays import code_plays, latest_captures

CLEAN_PLAY_COLUMNS = [
    "tournament_id", "game_id", "seq", "period", "period_label", "time", "player",
    "action_code", "side", "score_home", "score_away", "home_on", "away_on",
]

_CARRY = ("tournament_id", "period", "period_label", "time", "actor", "action_code",
          "side", "score_home", "score_away", "side_key")


def coded_plays(raw_plays: DataFrame) -> DataFrame:
    """Latest captures, ordered and coded, all rows kept (see ``code_plays``)."""
    return code_plays(latest_captures(raw_plays))


def lineups(coded: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Backfilled lineups of the kept plays, with the columns clean plays need and those named in ``carry``."""
    return track_lineups(coded, carry=(*_CARRY, *carry), backfill=True)


def clean_plays(raw_plays: DataFrame) -> DataFrame:
    """Ordered, coded plays with running score and players on court.

    Order, codes, scores and the shooting-foul look-ahead are computed over
    every row before substitutions and unidentified team rows are dropped;
    the lineups also see the dropped rows.  Games never affect each other.
    """
    return clean_from_coded(coded_plays(raw_plays))


def clean_from_coded(coded: DataFrame) -> DataFrame:
    """Clean plays of already coded plays (see ``coded_plays``)."""
    return (lineups(coded)
            .withColumnRenamed("actor", "player")
            .select(*CLEAN_PLAY_COLUMNS))
