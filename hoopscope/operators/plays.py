"""Play-by-play cleaning: captures, order, codes, sides, scores and shooting fouls.

Every step is keyed by game.  The plays are hash-partitioned by ``game_id``
once, in :func:`latest_captures`; every later window is partitioned by the
game (or by game and period, which the same partitioning satisfies), so the
cleaning needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopscope.functions.actions import (
    UNKNOWN, UNKNOWN_PERIOD_SORT, action_code, period_number,
)
from hoopscope.schemas import RAW_PLAY_COLUMNS

PAGE = ["game_id", "button_idx"]
# A period page shows at most a few hundred plays; one with more stored rows than this was captured or copied very often.
CROWDED_PAGE = 10_000
# The most plays that one task sorts and codes, some 4000 games.  More and smaller tasks would cost memory, not save it:
# up to 200 partitions Spark streams the rows it deals straight into files, above that it first gathers a whole split.
ROWS_PER_TASK = 1_500_000


def _dealt_by_game(rows: DataFrame, total: int) -> DataFrame:
    """Rows hash-partitioned by game, at most about ``ROWS_PER_TASK`` of them to a task."""
    spark = rows.sparkSession
    parts = -(-total // ROWS_PER_TASK)
    if parts <= spark.sparkContext.defaultParallelism:  # as many tasks as cores are enough
        return rows.repartition("game_id")
    return rows.repartition(max(parts, int(spark.conf.get("spark.sql.shuffle.partitions"))), "game_id")


def latest_captures(raw_plays: DataFrame) -> DataFrame:
    """Keep the latest capture of every period page and drop exact repeats.

    A page is (game_id, button_idx).  Only rows carrying the page's greatest
    ``fetched_at`` survive; rows equal in (game_id, button_idx, row_idx,
    fetched_at) are copies, so one of each is kept.  Different pages of a
    game may come from different captures.

    Rows are hash-partitioned by game once, with only the columns that are
    used later, and every later per-game step reuses that partitioning.  A
    first look at the page keys counts the rows: it sets how many partitions
    there are, so that a task's share stays the same however many games
    there are, and it finds crowded pages.  Their older captures and copies
    are combined away before the rows are dealt by game, so neither a huge
    group of copies nor a page captured very often reaches one task whole.
    """
    rows = raw_plays.select(*RAW_PLAY_COLUMNS).dropna(subset=[*PAGE, "fetched_at"])
    pages = rows.groupBy(*PAGE).agg(F.count(F.lit(1)).alias("_rows"), F.max("fetched_at").alias("_newest"))
    total, largest = pages.agg(F.sum("_rows"), F.max("_rows")).first()
    if (largest or 0) > CROWDED_PAGE:
        crowded = F.broadcast(pages.where(F.col("_rows") > CROWDED_PAGE).drop("_rows"))
        combined = (rows.join(crowded, PAGE).where(F.col("fetched_at") == F.col("_newest"))
                    .select(*RAW_PLAY_COLUMNS).distinct())
        rows = rows.join(crowded, PAGE, "left_anti").unionByName(combined)
    by_game = _dealt_by_game(rows, total or 0)
    # Newest capture first, copies side by side: one sort serves both tests.
    page = Window.partitionBy(*PAGE).orderBy(F.desc("fetched_at"), "row_idx")
    row = F.struct("fetched_at", "row_idx")
    return (by_game.withColumns({
        "_newest": F.first("fetched_at").over(page.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "_copy": F.lag(row).over(page).eqNullSafe(row)})
        .where((F.col("fetched_at") == F.col("_newest")) & ~F.col("_copy")).select(*RAW_PLAY_COLUMNS))


def _actor(player: Column) -> Column:
    return F.when(player.isNull() | (player == F.lit("")), F.lit("TEAM")).otherwise(player)


def classify_actions(plays: DataFrame) -> DataFrame:
    """Code each play's free-text action (see ``ACTION_PHRASES``)."""
    return plays.select("game_id", "button_idx", "row_idx",
                        action_code(F.col("action")).alias("action_code"))


def attribute_plays(plays: DataFrame) -> DataFrame:
    """Home or away side of each play, and its actor (``TEAM`` for a blank player).

    A play is home only when ``side`` equals ``local`` exactly; a NULL side or
    one naming neither team counts as away.
    """
    return plays.select(
        "game_id", "button_idx", "row_idx",
        F.when(F.col("side") == F.col("local"), F.lit("home")).otherwise(F.lit("away")).alias("side_key"),
        _actor(F.col("player")).alias("actor"),
    )


def play_order_columns() -> list[Column]:
    """Chronological order of a game's rows.

    Label blocks by period number (unknown labels last), then by the label's
    first button; within a block buttons descending and rows descending,
    since row 0 is the newest row of a page.
    """
    return [
        F.coalesce(F.col("period"), F.lit(UNKNOWN_PERIOD_SORT)),
        F.col("_label_first_button"),
        F.col("period_label"),
        F.col("button_idx").desc(),
        F.col("row_idx").desc(),
    ]


def code_plays(plays: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """All per-row cleaning steps in one pass over each game.

    Adds ``period_label`` (the raw label), ``period`` (its number), ``seq``,
    the raw and final ``action_code``, ``side_key``, ``actor``, carried
    integer scores and ``kept``.  Scores, the shooting-foul look-ahead and
    later the lineups see every row, including rows that are not kept.
    Other columns of ``plays`` named in ``carry`` are passed through.
    """
    game = Window.partitionBy("game_id")
    df = (
        plays.withColumnRenamed("period", "period_label")
        .withColumn("period", period_number(F.col("period_label")))
        .withColumn("_label_first_button",
                    F.min("button_idx").over(Window.partitionBy("game_id", "period_label")))
        .withColumn("raw_code", action_code(F.col("action")))
        .withColumn("actor", _actor(F.col("player")))
    )
    ordered = game.orderBy(*play_order_columns())
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def carried(col: str) -> Column:
        shown = F.when(F.col(col) != F.lit(""), F.col(col).try_cast("int"))
        return F.coalesce(F.last(shown, ignorenulls=True).over(running), F.lit(0)).alias(col)

    next_same_block = F.lead("period_label").over(ordered) == F.col("period_label")
    shooting = (
        (F.col("raw_code") == F.lit("PFRec"))
        & F.coalesce(next_same_block, F.lit(False))
        & F.coalesce(F.lead("raw_code").over(ordered).isin("FTM", "FTA"), F.lit(False))
        & F.coalesce(F.lead("player").over(ordered) == F.col("actor"), F.lit(False))
    )
    out = df.select(
        "tournament_id", "game_id", "button_idx", "row_idx", "local", "visitor",
        "period", "period_label", "time", "player", "action", "side", "fetched_at",
        "raw_code", "actor",
        F.row_number().over(ordered).alias("seq"),
        carried("score_home"),
        carried("score_away"),
        F.when(shooting, F.lit("PFRecShot")).otherwise(F.col("raw_code")).alias("action_code"),
        *[c for c in carry if c not in RAW_PLAY_COLUMNS],
    )
    return out.withColumns({
        "side_key": F.when(F.col("side") == F.col("local"), F.lit("home")).otherwise(F.lit("away")),
        "kept": ~F.col("action_code").isin("IN", "OUT")
        & ~((F.col("actor") == F.lit("TEAM")) & (F.col("action_code") == F.lit(UNKNOWN))),
    })


def order_plays(coded: DataFrame) -> DataFrame:
    """Chronological position ``seq`` and numeric period of each play."""
    return coded.select("game_id", "seq", "period", "period_label", "button_idx", "row_idx")


def fill_scores(coded: DataFrame) -> DataFrame:
    """Each side's last shown score carried forward, 0 before the first."""
    return coded.select("game_id", "seq", "score_home", "score_away")


def mark_shooting_fouls(coded: DataFrame) -> DataFrame:
    """Codes after a drawn foul followed at once by the same player's free throw."""
    return coded.select("game_id", "seq", "action_code")


def drop_non_plays(coded: DataFrame) -> DataFrame:
    """Kept plays: no substitutions, no unidentified team rows."""
    return coded.where("kept").select("game_id", "seq", "action_code", "actor")
