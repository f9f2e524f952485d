"""Box-score queries: statistics-page rows to box scores, checks and upserts."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from hoopscope.operators import boxscores as bx
from hoopscope.schemas import PLAYER_BOX, PLAYER_BOX_COLUMNS
from hoopscope.session import run_dir
from hoopscope.sources.tables import read_table, read_written


def classify_box_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Team totals rows and player rows of every stored statistics page."""
    return bx.classify_box_rows(read_table(spark, folder, "box_rows"))


def player_box_score(spark: SparkSession, folder: str) -> DataFrame:
    """Player rows of statistics pages shaped into the player box-score table."""
    return bx.player_box_score(classify_box_rows(spark, folder))


def team_box_score(spark: SparkSession, folder: str) -> DataFrame:
    """Team totals rows of statistics pages shaped into the team box-score table."""
    return bx.team_box_score(classify_box_rows(spark, folder))


def validate_box_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Check both stored box tables; write valid rows and quarantined rows.

    Returns the failing (row, check) pairs, read back from the quarantine
    table just written.
    """
    checked = bx.check_box_scores(read_table(spark, folder, "team_box"),
                                  read_table(spark, folder, "player_box"))
    tables = bx.write_validated(checked, run_dir(spark, "validated-box-scores"))
    # Partition columns come last when the table is read back.
    schema = checked.drop("source", "tournament_id").schema
    schema = StructType(schema.fields + [StructField("source", StringType()),
                                         StructField("tournament_id", StringType())])
    try:
        quarantine = spark.read.schema(schema).parquet(tables["quarantine"])
    except AnalysisException:
        # Every row passed: nothing was quarantined.
        quarantine = spark.createDataFrame([], schema)
    return bx.failed_checks(quarantine).select(
        "source", "tournament_id", "team_name", "player", "check")


def upsert_player_box(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the statistics pages into the stored player and team tables.

    Both merged tables are written to a new folder; the player table is
    returned as read back from it.
    """
    out = run_dir(spark, "upserted-box-scores")
    bx.write_upserted(read_table(spark, folder, "player_box"), read_table(spark, folder, "team_box"),
                      read_table(spark, folder, "box_rows"), f"{out}/player_box", f"{out}/team_box")
    return read_written(spark, f"{out}/player_box", PLAYER_BOX).select(*PLAYER_BOX_COLUMNS)
