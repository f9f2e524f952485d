"""Play-by-play queries over a folder of stored tables.

Each function takes a session and the folder holding the tables and returns
a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopscope.operators import audit, lineups as lu, plays as pl, sequences
from hoopscope.plans import clean
from hoopscope.sources.tables import read_table


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_plays")


def _coded(spark: SparkSession, folder: str) -> DataFrame:
    return clean.coded_plays(_raw(spark, folder))


def latest_captures(spark: SparkSession, folder: str) -> DataFrame:
    """The plays: latest capture of every period page, without exact repeats."""
    return pl.latest_captures(_raw(spark, folder))


def order_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Chronological position and numeric period of every play."""
    return pl.order_plays(_coded(spark, folder))


def classify_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Action code of every play."""
    return pl.classify_actions(pl.latest_captures(_raw(spark, folder)))


def attribute_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Side and actor of every play."""
    return pl.attribute_plays(pl.latest_captures(_raw(spark, folder)))


def fill_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Running score of both sides on every play."""
    return pl.fill_scores(_coded(spark, folder))


def mark_shooting_fouls(spark: SparkSession, folder: str) -> DataFrame:
    """Action codes with shooting fouls told apart."""
    return pl.mark_shooting_fouls(_coded(spark, folder))


def drop_non_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Plays left after substitutions and unidentified team rows are removed."""
    return pl.drop_non_plays(_coded(spark, folder))


def track_lineups(spark: SparkSession, folder: str) -> DataFrame:
    """Players on court per side after every kept play, before backfill."""
    return lu.track_lineups(_coded(spark, folder)).select(
        "game_id", "seq", "home_on", "away_on", "inferred")


def backfill_lineups(spark: SparkSession, folder: str) -> DataFrame:
    """Players on court after backfilling players first seen later in a period."""
    return clean.lineups(_coded(spark, folder)).select("game_id", "seq", "home_on", "away_on")


def lineup_slots(spark: SparkSession, folder: str) -> DataFrame:
    """The five named lineup slots per side of every kept play."""
    return lu.lineup_slots(clean.lineups(_coded(spark, folder)))


def clean_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered, coded plays with running score and lineups, for every game."""
    return clean.clean_plays(_raw(spark, folder))


def game_final_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Final score and period count of every game."""
    return audit.game_final_scores(_raw(spark, folder))


def play_log_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per-game quality figures of the stored play-by-play."""
    return audit.play_log_audit(_raw(spark, folder))


def _kept(spark: SparkSession, folder: str) -> DataFrame:
    return _coded(spark, folder).where("kept")


def assist_network(spark: SparkSession, folder: str) -> DataFrame:
    """Who sets up whom: every team's baskets by passer and scorer."""
    return sequences.assist_network(_kept(spark, folder))


def possession_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every possession of every game with its team, points and outcome."""
    return sequences.possession_log(_kept(spark, folder))


def game_flow(spark: SparkSession, folder: str) -> DataFrame:
    """How every game went: lead changes, ties, largest leads and longest scoring runs."""
    return sequences.game_flow(_kept(spark, folder))
