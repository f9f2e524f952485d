"""Rows that a rerun must replace, files with awkward names, and the sections of both reports."""

import pandas as pd
from pyspark.sql import functions as F
from hoopscope.operators import opponents
from hoopscope.functions import text
from hoopscope.schemas import PLAYER_BOX, PLAYER_BOX_COLUMNS


def player_rows(spark, names, tournaments=("T1", "T2")):
    """Made-up player rows, one per tournament and name."""
    row = {c: 1 for c in PLAYER_BOX_COLUMNS} | {"team_name": "A, \"B\"", "min": "10:00"}
    rows = [tuple((row | {"tournament_id": t, "player": n})[f.name] for f in PLAYER_BOX.fields) for t in tournaments for n in names]
    return spark.createDataFrame(rows, PLAYER_BOX)


def test_one_participant_row_when_pages_swap_sides(spark):
    plays = spark.createDataFrame([("T", "g", "A", "B"), ("T", "g", "B", "A")], "tournament_id string, game_id string, local string, visitor string")
    listed = spark.createDataFrame([("T", "A"), ("T", "B")], "tournament_id string, team_name string")
    assert sorted((r.team_name, r.role) for r in opponents.game_participants(plays, listed).collect()) == [("A", "home"), ("B", "home")]


def test_minutes_with_a_line_break_are_null(spark):
    rows = spark.createDataFrame([("12:30",), ("12:30\n",)], "m string").select(text.minutes_mmss(F.col("m")).alias("v")).collect()
    assert [r.v for r in rows] == [12.5, None]
