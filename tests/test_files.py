"""CSV interchange files: box-score tables and per-game play logs, written and read back."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F
from hoopscope.sources.tables import spread_by_tournament


def _player_rows():
    # Made-up players: accents, apostrophe, a comma in a name, NULL cells, no games played.
    base = [3, 1, 10, 2, 4, 1, 3, 3, 4, 1, 2, 3, 1, 2, 0, 1, 2, 1, 5]
    return [
        ("T1", "Café Lions", "ÑANDÚ O'NEIL", 3, 1, "14:12", *base[1:]),
        ("T1", "Café Lions", "SMITH, JR", 0, 0, None, *([None] * 18)),
        ("T2", "Tigers", "ZED", 5, 5, "1:02:30", *base[1:]),
        ("T2", "Tigers", "ZED", 5, 5, "1:02:30", *base[1:]),
    ]


def test_box_score_files_are_written_by_all_tasks(spark):
    # Made-up teams of many tournaments, so few bytes that they would fit into one task.
    teams = spark.range(40).select(F.concat(F.lit("T"), "id").alias("tournament_id"))
    tasks = spread_by_tournament(teams).select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks == spark.sparkContext.defaultParallelism
