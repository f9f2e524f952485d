"""Declared schemas and column lists shared by the operators."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 box-score counters in their fixed order: points; twos, threes and
# free throws made and attempted; offensive, defensive and total rebounds;
# assists, steals, turnovers, blocks, shots blocked by opponents, fouls
# committed, fouls drawn and the performance index.
COUNTERS = [
    "pts", "fg2m", "fg2a", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb",
    "ast", "stl", "tov", "blk", "blka", "fc", "fd", "pir",
]

# Column headings of the exported box-score files, in the same order.
COUNTER_HEADINGS = [
    "PTS", "2PM", "2PA", "3PM", "3PA", "FTM", "FTA", "OR", "DR", "TR",
    "AST", "STL", "TO", "BLK", "BLKA", "FC", "FD", "PIR",
]

OPP_COUNTERS = [f"opp_{c}" for c in COUNTERS]

# A statistics page with fewer rows than this was cut off while loading.
MIN_TABLE_ROWS = 6

RAW_PLAY_COLUMNS = [
    "tournament_id", "game_id", "button_idx", "row_idx", "local", "visitor",
    "period", "time", "player", "action", "side", "score_home", "score_away",
    "fetched_at",
]

RAW_PLAYS = T.StructType([
    T.StructField("tournament_id", T.StringType()),
    T.StructField("game_id", T.StringType()),
    T.StructField("button_idx", T.IntegerType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("local", T.StringType()),
    T.StructField("visitor", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("player", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("side", T.StringType()),
    T.StructField("score_home", T.StringType()),
    T.StructField("score_away", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("tournament_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("final_url", T.StringType()),
    T.StructField("round", T.IntegerType()),
    T.StructField("team_name", T.StringType()),
    T.StructField("game_id", T.StringType()),
    T.StructField("period_label", T.StringType()),
    T.StructField("button_idx", T.IntegerType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

TEAM_BOX = T.StructType(
    [T.StructField("tournament_id", T.StringType()),
     T.StructField("team_name", T.StringType()),
     T.StructField("gp", T.LongType()),
     T.StructField("min", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in COUNTERS]
)

PLAYER_BOX = T.StructType(
    [T.StructField("tournament_id", T.StringType()),
     T.StructField("team_name", T.StringType()),
     T.StructField("player", T.StringType()),
     T.StructField("gp", T.LongType()),
     T.StructField("gs", T.LongType()),
     T.StructField("min", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in COUNTERS]
)

OPPONENT_BOX = T.StructType(
    [T.StructField("tournament_id", T.StringType()),
     T.StructField("team_name", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in OPP_COUNTERS]
)

TEAM_BOX_COLUMNS = [f.name for f in TEAM_BOX.fields]
PLAYER_BOX_COLUMNS = [f.name for f in PLAYER_BOX.fields]
OPPONENT_BOX_COLUMNS = [f.name for f in OPPONENT_BOX.fields]
