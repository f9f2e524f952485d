"""Box scores, standings and checks counted game by game from play-by-play.

Statistics pages give tournament totals only.  These operators start from
the counts of every latest page capture (``latest_page_counts``), so raw
plays are reduced on the map side and never shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopscope.functions.actions import UNKNOWN
from hoopscope.functions.text import ratio, strip_ws
from hoopscope.operators.counting import box_counters
from hoopscope.schemas import COUNTERS

TEAM_ACTOR = "TEAM"
TEAM_KEY = ["tournament_id", "team_name"]


def game_box_scores(player_counts: DataFrame) -> DataFrame:
    """Every player's box score in every game.

    ``player_counts`` holds ``tournament_id``, ``game_id``, ``side``,
    ``player``, ``action_code`` and ``n``.  A play counts for the team its
    side names.  Substitutions and a team's unidentified plays are no plays.
    Names lose white space at both ends; plays without a name are gathered
    under ``TEAM``.  A player whose plays count toward nothing has a row of
    zeros.
    """
    nameless = F.coalesce(F.col("player"), F.lit("")).isin("", TEAM_ACTOR)
    is_play = ~F.col("action_code").isin("IN", "OUT") & ~(nameless & (F.col("action_code") == F.lit(UNKNOWN)))
    name = strip_ws(F.col("player"))
    plays = player_counts.where(is_play & F.col("side").isNotNull()).select(
        "tournament_id", "game_id", F.col("side").alias("team_name"),
        F.when(name.isNull() | (name == ""), F.lit(TEAM_ACTOR)).otherwise(name).alias("player"), "action_code", "n")
    return box_counters(plays, ["tournament_id", "game_id", "team_name", "player"])


def tournament_standings(final_scores: DataFrame, team_box: DataFrame) -> DataFrame:
    """Wins, losses and points of every listed team, ranked within its tournament.

    A team's games are those whose local or visitor it is by name; an equal
    score is a game that nobody won.  Ranked by share of wins (teams without
    games last), then point difference, then name.
    """
    def seen_by(team: str, own: str, other: str) -> DataFrame:
        return final_scores.select("tournament_id", F.col(team).alias("team_name"), "game_id",
                                   F.col(own).alias("own"), F.col(other).alias("other"))

    sides = seen_by("local", "home_pts", "away_pts").unionAll(seen_by("visitor", "away_pts", "home_pts"))
    totals = sides.groupBy(*TEAM_KEY).agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("own") > F.col("other")).alias("wins"),
        F.count_if(F.col("own") < F.col("other")).alias("losses"),
        F.sum("own").alias("pts_for"), F.sum("other").alias("pts_against"))
    figures = ["games", "wins", "losses", "pts_for", "pts_against"]
    table = (team_box.select(*TEAM_KEY).join(totals, TEAM_KEY, "left").na.fill(0, figures)
             .withColumn("win_pct", ratio(F.col("wins"), F.col("games"))))
    order = Window.partitionBy("tournament_id").orderBy(
        F.desc_nulls_last("win_pct"), (F.col("pts_for") - F.col("pts_against")).desc(), "team_name")
    return table.select(*TEAM_KEY, F.row_number().over(order).alias("rank"), "games", "wins", "losses", "win_pct",
                        "pts_for", "pts_against")


def reconcile_team_totals(team_box: DataFrame, counts: DataFrame, participants: DataFrame) -> DataFrame:
    """Every team's stored totals beside those counted from its play-by-play, one row per figure.

    ``counts`` holds ``tournament_id``, ``side``, ``action_code`` and ``n``;
    a play counts for the team its side names.  Games are those of
    ``participants``.  A team without plays has counted nothing.
    """
    played = participants.groupBy(*TEAM_KEY).agg(F.count(F.lit(1)).alias("gp"))
    own = counts.where("side is not null").withColumnRenamed("side", "team_name")
    figures = ["gp", *COUNTERS]
    found = (box_counters(own, TEAM_KEY).join(played, TEAM_KEY, "full")
             .select(*TEAM_KEY, *[F.coalesce(c, F.lit(0)).alias(f"counted_{c}") for c in figures]))
    pairs = F.array(*[F.struct(F.lit(c).alias("figure"), F.col(c).alias("stored"),
                               F.coalesce(f"counted_{c}", F.lit(0)).cast("bigint").alias("counted")) for c in figures])
    return (team_box.select(*TEAM_KEY, *figures).join(found, TEAM_KEY, "left")
            .select(*TEAM_KEY, F.inline(pairs))
            .withColumn("difference", F.col("counted") - F.col("stored")))
