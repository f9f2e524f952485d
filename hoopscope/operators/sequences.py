"""What follows what within a game: assists, possessions, leads and runs.

All functions take the kept, coded plays (see ``plays.code_plays``), which lie
dealt by game; every window is within one game.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hoopscope.functions.text import ratio, strip_ws
from hoopscope.operators.counting import counted
from hoopscope.operators.lineups import TEAM_ACTOR

# Plays that a team makes only while it attacks.
ATTACKING = ("2PM", "2PA", "3PM", "3PA", "FTM", "FTA", "OREB", "TOV")


def _game() -> WindowSpec:
    return Window.partitionBy("game_id").orderBy("seq")


def _so_far() -> WindowSpec:
    return _game().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _name(player: Column) -> Column:
    bare = strip_ws(player)
    return F.when(bare.isNull() | (bare == ""), F.lit(TEAM_ACTOR)).otherwise(bare)


def assist_network(kept: DataFrame) -> DataFrame:
    """Baskets of every team by who set them up and who scored, with their share of the scorer's baskets.

    A basket is assisted when the very next play of the game is an assist of
    the same side and period; ``passer`` is empty for the others.  Baskets
    without a side belong to nobody.
    """
    def following(column: str) -> Column:
        return F.lead(column).over(_game())

    assisted = ((following("action_code") == "AST") & (following("side") == F.col("side"))
                & (following("period_label") == F.col("period_label")))
    baskets = kept.select("tournament_id", F.col("side").alias("team_name"), "action_code", _name(F.col("actor")).alias("scorer"),
                          F.when(assisted, _name(following("actor"))).otherwise(F.lit("")).alias("passer"))
    made = lambda code: F.count_if(F.col("action_code") == code)
    pairs = (baskets.where(F.col("action_code").isin("2PM", "3PM") & F.col("team_name").isNotNull())
             .groupBy("tournament_id", "team_name", "passer", "scorer").agg(made("2PM").alias("fg2m"), made("3PM").alias("fg3m")))
    baskets_of = F.col("fg2m") + F.col("fg3m")
    scorer = Window.partitionBy("tournament_id", "team_name", "scorer")
    return pairs.select("*", (2 * F.col("fg2m") + 3 * F.col("fg3m")).alias("pts"),
                        ratio(baskets_of, F.sum(baskets_of).over(scorer)).alias("share"))


def possession_log(kept: DataFrame) -> DataFrame:
    """Every possession of every game: who had the ball, from which play to which, points and outcome.

    A possession is an unbroken run of attacking plays of one side within a
    period.  All other plays, and those whose side is neither team, end
    nothing.
    """
    attacks = kept.where(F.col("action_code").isin(*ATTACKING) & ((F.col("side") == F.col("local")) | (F.col("side") == F.col("visitor"))))
    goes_on = ((F.lag("side").over(_game()) == F.col("side")) & (F.lag("period_label").over(_game()) == F.col("period_label")))
    numbered = (attacks.withColumn("_new", F.when(goes_on, 0).otherwise(1))
                .withColumn("possession", F.sum("_new").over(_so_far()).cast("int")))
    return numbered.groupBy("game_id", "possession").agg(
        F.min("tournament_id").alias("tournament_id"), F.min("side").alias("team_name"), F.min("period_label").alias("period_label"),
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("n_plays"),
        F.sum(counted("pts")).cast("bigint").alias("pts"), F.max_by("action_code", "seq").alias("outcome"),
    ).select("tournament_id", "game_id", "possession", "team_name", "period_label", "first_seq", "last_seq", "n_plays", "pts", "outcome")


def _longest_run(plays: DataFrame, own: str, other: str, name: str) -> DataFrame:
    """Adds how much ``own`` has risen, at each play, since its lowest value while ``other`` stood still."""
    stretch, low = f"_{name}_stretch", f"_{name}_low"
    changed = F.when(F.col(other) != F.lag(other, 1, 0).over(_game()), 1).otherwise(0)
    plays = plays.withColumn(f"_{name}_changed", changed).withColumn(stretch, F.sum(f"_{name}_changed").over(_so_far()))
    # Stretches are numbered upwards, so the greatest pair so far holds the current stretch and its lowest value.
    # That needs no order but the game's own, while a window per stretch would sort all plays again.
    since = -F.max(F.struct(F.col(stretch).alias("stretch"), (-F.col(own)).alias("below"))).over(_so_far())["below"]
    # The first stretch starts at nil, before the first play.
    plays = plays.withColumn(low, F.when(F.col(stretch) == 0, F.least(since, F.lit(0))).otherwise(since))
    return plays.withColumn(name, F.col(own) - F.col(low))


def game_flow(kept: DataFrame) -> DataFrame:
    """Lead changes, ties, largest leads and longest scoring runs of every game, which starts at 0 to 0.

    Ties between two leads are no change by themselves.  A run is what one side
    scores while the other scores nothing, across periods.
    """
    margin, leader = F.col("margin"), F.signum("margin")
    plays = kept.select("tournament_id", "game_id", "seq", "score_home", "score_away",
                        (F.col("score_home") - F.col("score_away")).alias("margin"))
    plays = _longest_run(_longest_run(plays, "score_home", "score_away", "home_run"), "score_away", "score_home", "away_run")
    before = _game().rowsBetween(Window.unboundedPreceding, -1)
    flagged = plays.withColumns({
        "changed": F.coalesce((margin != 0) & (leader != F.last(F.when(margin != 0, leader), ignorenulls=True).over(before)), F.lit(False)),
        "tied": (margin == 0) & (F.lag("margin", 1, 0).over(_game()) != 0)})
    most = lambda value: F.greatest(F.max(value), F.lit(0)).cast("int")
    return flagged.groupBy("game_id").agg(
        F.min("tournament_id").alias("tournament_id"), F.count_if("changed").alias("lead_changes"), F.count_if("tied").alias("times_tied"),
        most(margin).alias("home_max_lead"), most(-margin).alias("away_max_lead"),
        most(F.col("home_run")).alias("home_run"), most(F.col("away_run")).alias("away_run"),
    ).select("tournament_id", "game_id", "lead_changes", "times_tied", "home_max_lead", "away_max_lead", "home_run", "away_run")
