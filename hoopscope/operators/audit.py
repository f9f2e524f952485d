"""Per-game summaries of the play-by-play: final scores and data quality.

Both summaries need only facts about each stored page capture (row counts,
the newest shown scores, the period label), so they start with one
aggregate per page capture that works on the map side: raw rows never
shuffle, copies of a row are counted once through the set of their
``row_idx``, and everything after that handles a few rows per page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopscope.functions.actions import (PERIOD_NUMBERS, UNKNOWN, UNKNOWN_PERIOD_SORT, action_code,
                                        period_number)

PAGE_CAPTURE = ["game_id", "button_idx", "fetched_at"]


def _rows_where(cond: Column) -> Column:
    """Distinct rows (by ``row_idx``) of a page capture meeting ``cond``."""
    return F.size(F.collect_set(F.when(cond, F.col("row_idx")))).cast("bigint")


def _newest_shown(col: str) -> Column:
    """(row_idx, score) of the page's newest row showing a score of one side, else NULL.

    Row 0 is the newest row of a page.
    """
    score = F.when(F.col(col) != F.lit(""), F.col(col).try_cast("int"))
    return F.min_by(F.struct(F.col("row_idx").alias("r"), score.alias("v")),
                    F.when(score.isNotNull(), F.col("row_idx")))


def _latest_only(pages: DataFrame) -> DataFrame:
    page = Window.partitionBy("game_id", "button_idx")
    return (pages.withColumn("_newest", F.max("fetched_at").over(page))
            .where(F.col("fetched_at") == F.col("_newest")).drop("_newest"))


def game_final_scores(raw_plays: DataFrame) -> DataFrame:
    """Final score of every game: the carried scores on its last row in play order.

    The carried score of the last row is the last shown score of each side
    in play order, or 0.  Play order puts period blocks by number (unknown
    labels last, then by the label's first button), and within a block
    buttons and rows newest first reversed, so the last shown score of a
    side is the newest shown score of the last page showing one.
    """
    pages = _latest_only(
        raw_plays.groupBy("tournament_id", *PAGE_CAPTURE, "period", "local", "visitor").agg(
            F.min("row_idx").alias("newest_row"),
            _newest_shown("score_home").alias("home"),
            _newest_shown("score_away").alias("away"),
        )
    )
    first_button = F.min("button_idx").over(Window.partitionBy("game_id", "period"))
    ordered = pages.withColumns({
        "_p": F.coalesce(period_number(F.col("period")), F.lit(UNKNOWN_PERIOD_SORT)),
        "_b": first_button,
    })

    def position(row: Column) -> Column:
        """Play order of a row of the page: later rows compare greater."""
        return F.struct(F.col("_p"), F.col("_b"), F.col("period"), -F.col("button_idx"), -row)

    def last_shown(side: str) -> Column:
        shown = F.col(side)
        return F.coalesce(F.max_by(shown["v"], F.when(shown["v"].isNotNull(), position(shown["r"]))),
                          F.lit(0)).cast("int")

    last = F.max_by(F.struct("tournament_id", "local", "visitor"), position(F.col("newest_row")))
    return (
        ordered.groupBy("game_id")
        .agg(last.alias("_last"), last_shown("home").alias("home_pts"),
             last_shown("away").alias("away_pts"),
             F.countDistinct("period").cast("int").alias("n_periods"))
        .select("_last.tournament_id", "game_id", "_last.local", "_last.visitor",
                "home_pts", "away_pts", "n_periods")
    )


def play_log_audit(raw_plays: DataFrame) -> DataFrame:
    """Quality figures per game: stored rows and captures, then facts about the latest plays.

    Counts use exact text comparison; a label is shared when it appears on
    more than one period button of the game's latest pages.  The figures
    come from one chain over the page-capture aggregate (flag the latest
    capture of each page, flag shared labels, group by game), so the raw
    rows are read once.
    """
    known = [name for name, _ in PERIOD_NUMBERS]
    code = action_code(F.col("action"))
    pages = raw_plays.groupBy(*PAGE_CAPTURE, "period").agg(
        F.count(F.lit(1)).alias("stored"),
        _rows_where(F.lit(True)).alias("rows"),
        _rows_where(F.col("side").isNull()).alias("null_side"),
        _rows_where(F.col("player").isNull() | (F.col("player") == F.lit(""))).alias("blank_player"),
        _rows_where(code == F.lit(UNKNOWN)).alias("unknown_action"),
    ).repartition("game_id")
    latest = F.col("fetched_at") == F.max("fetched_at").over(Window.partitionBy("game_id", "button_idx"))
    flagged = pages.withColumn("_latest", latest)
    buttons = F.size(F.collect_set(F.when(F.col("_latest"), F.col("button_idx")))
                     .over(Window.partitionBy("game_id", "period")))
    flagged = flagged.withColumn("_shared", F.col("_latest") & (buttons > 1))

    def latest_sum(col: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_latest"), col)), F.lit(0)).cast("bigint")

    return flagged.groupBy("game_id").agg(
        F.sum("stored").cast("bigint").alias("n_raw_rows"),
        F.countDistinct("fetched_at").cast("bigint").alias("n_captures"),
        latest_sum(F.col("rows")).alias("n_rows"),
        latest_sum(F.col("null_side")).alias("n_null_side"),
        latest_sum(F.col("blank_player")).alias("n_blank_player"),
        latest_sum(F.col("unknown_action")).alias("n_unknown_action"),
        latest_sum(F.when(~F.col("period").isin(*known), F.col("rows"))).alias("n_unknown_period"),
        F.countDistinct(F.when(F.col("_shared"), F.col("period"))).cast("bigint").alias("n_shared_labels"),
    )
