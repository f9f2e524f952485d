"""Properties: results do not depend on input partitioning or order, and games do not affect each other."""

import math

from pyspark.sql import functions as F

from compare import data_dir
from hoopscope.plans import clean
from hoopscope.sources.tables import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple(str(v) for v in t))


def test_clean_plays_ignore_partitioning_and_order(spark):
    raw = read_table(spark, data_dir("sf0.001"), "raw_plays")
    shuffled = raw.repartition(7, F.rand(3)).sortWithinPartitions(F.rand(5))
    assert _rows(clean.clean_plays(raw)) == _rows(clean.clean_plays(shuffled))


def test_games_do_not_affect_each_other(spark):
    raw = read_table(spark, data_dir("sf0.001"), "raw_plays")
    games = sorted(r.game_id for r in raw.select("game_id").distinct().collect())
    some = games[::2]
    alone = clean.clean_plays(raw.where(F.col("game_id").isin(some)))
    together = clean.clean_plays(raw).where(F.col("game_id").isin(some))
    assert _rows(alone) == _rows(together)
