"""Whole jobs: stored pages and rows to written box scores, play logs, opponent totals and reports.

Every job takes its input tables and an output folder, writes its tables
there (replacing what a previous run wrote), and returns a small DataFrame
read back from what it wrote.  Tournaments are never processed one at a
time: each job covers every tournament, team and game in one pass.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hoopscope.operators import boxscores as bx
from hoopscope.operators import games
from hoopscope.operators import opponents as op
from hoopscope.operators import players as pl
from hoopscope.operators import teams as tm
from hoopscope.plans import clean
from hoopscope.plans.file_queries import rows_per_team, write_all_box_scores, write_game_logs
from hoopscope.plans.page_queries import last_listed_round
from hoopscope.plans.player_queries import PlayerStyles
from hoopscope.schemas import (OPPONENT_BOX, OPPONENT_BOX_COLUMNS, PLAYER_BOX, PLAYER_BOX_COLUMNS,
                               RAW_PLAY_COLUMNS, TEAM_BOX, TEAM_BOX_COLUMNS)
from hoopscope.sources import files
from hoopscope.sources import pages as pg
from hoopscope.sources.tables import by_tournament, read_written, spread_by_tournament, written_once

PARTICIPANTS = StructType([
    StructField("tournament_id", StringType()), StructField("game_id", StringType()),
    StructField("team_name", StringType()), StructField("role", StringType()),
])

BOX_ROW_COLUMNS = ["tournament_id", "team_name", "title", "total_label", "cells", "fetched_at",
                   "row_pos"]


def all_box_rows(snapshots: DataFrame, box_rows: DataFrame) -> DataFrame:
    """Statistics-page rows: extracted from stored pages, plus the rows extracted earlier."""
    extracted = pg.extract_box_rows(snapshots, with_capture_time=True).select(*BOX_ROW_COLUMNS)
    return extracted.unionByName(box_rows.select(*BOX_ROW_COLUMNS))


def collect_box_scores(snapshots: DataFrame, box_rows: DataFrame, out: str) -> DataFrame:
    """Pages to player and team box scores of every tournament, written as Parquet and CSV.

    Each team's newest statistics page wins.  Writes ``player_box`` and
    ``team_box`` (Parquet, partitioned by tournament) and the CSV box-score
    files; returns the rows written per kind and team.  Teams that a stored
    team page lists but no statistics page covers are returned with 0 rows.
    """
    spark = snapshots.sparkSession
    rows = written_once(all_box_rows(snapshots, box_rows), f"{out}/extracted/box_rows")
    empty_players = spark.createDataFrame([], PLAYER_BOX)
    empty_teams = spark.createDataFrame([], TEAM_BOX)
    bx.write_upserted(empty_players, empty_teams, rows, f"{out}/player_box", f"{out}/team_box")
    players = read_written(spark, f"{out}/player_box", PLAYER_BOX).select(*PLAYER_BOX_COLUMNS)
    teams = read_written(spark, f"{out}/team_box", TEAM_BOX).select(*TEAM_BOX_COLUMNS)
    written = {}
    for kind, table in (("player", players), ("team", teams)):
        if files.write_box_scores(table, f"{out}/files/{kind}", kind):
            written[kind] = f"{out}/files/{kind}"
    found = rows_per_team(spark, written)
    listed = pg.extract_team_links(snapshots).select(
        F.explode(F.array(F.lit("player"), F.lit("team"))).alias("kind"), "tournament_id", "team_name").distinct()
    missing = listed.join(found, ["kind", "tournament_id", "team_name"], "left_anti")
    return found.unionByName(missing.withColumn("rows", F.lit(0).cast("bigint")))


def all_game_links(snapshots: DataFrame, game_links: DataFrame, out: str) -> DataFrame:
    """Game links of the valid stored round pages, plus the links read earlier."""
    rounds = written_once(pg.round_pages(snapshots), f"{out}/extracted/rounds")
    extracted = pg.extract_game_links(rounds, pg.valid_rounds(rounds))
    columns = ["tournament_id", "round", "link_pos", "title", "url"]
    return extracted.select(*columns).unionByName(game_links.select(*columns))


def all_raw_plays(snapshots: DataFrame, raw_plays: DataFrame) -> DataFrame:
    """Raw play rows: extracted from stored period pages, plus the rows extracted earlier."""
    return (pg.extract_raw_plays(snapshots).select(*RAW_PLAY_COLUMNS)
            .unionByName(raw_plays.select(*RAW_PLAY_COLUMNS)))


def collect_play_logs(snapshots: DataFrame, game_links: DataFrame, raw_plays: DataFrame,
                      out: str) -> DataFrame:
    """Pages to raw and clean play logs, one CSV file per game.

    Returns the table of written files (kind, game_id, file_name, path, rows).
    """
    plays = written_once(all_raw_plays(snapshots, raw_plays), f"{out}/extracted/raw_plays")
    titles = files.game_titles(all_game_links(snapshots, game_links, out))
    return write_game_logs(plays, titles, f"{out}/logs")


def write_clean_plays(raw_plays: DataFrame, team_box: DataFrame, out: str) -> StructType:
    """Write the clean plays of every game, keyed by game, and the game participants.

    ``clean_plays`` is partitioned by tournament; within it a game's rows
    sit together in one file, in ``seq`` order.  ``participants`` lists the listed teams
    of every game, read from the team names of every latest page capture
    (also of rows the clean plays drop) by a map-side aggregate, which costs
    far less than keeping the coded plays for a second pass.  Returns the
    schema of the clean plays.
    """
    plays = clean.clean_plays(raw_plays)
    # The lineup pass holds each game whole in one task, and a tournament is
    # only ever spread by such tasks, so sorting within tasks suffices; the
    # sort also gives the partitioned writer the tournament order it needs.
    writes = [
        by_tournament(plays).sortWithinPartitions("tournament_id", "game_id", "seq")
        .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("tournament_id"),
        spread_by_tournament(op.game_participants(op.latest_page_teams(raw_plays), team_box))
        .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("tournament_id"),
    ]
    # The two writes are independent jobs; submitted together, the small one
    # runs while the lineup pass leaves task slots free.
    with ThreadPoolExecutor(max_workers=2) as pool:
        done = [pool.submit(w.parquet, f"{out}/{name}")
                for w, name in zip(writes, ("clean_plays", "participants"))]
        for job in done:
            job.result()
    return plays.schema


def opponent_box_from_logs(raw_plays: DataFrame, team_box: DataFrame, out: str) -> DataFrame:
    """Raw plays and the team list to the stored opponent box score of every team.

    Writes the clean plays and the game participants, then, from them, the
    opponent box table (``opponent_box``, partitioned by tournament).  All
    three are overwritten on a rerun, never appended to.  Returns the stored
    opponent table.
    """
    spark = raw_plays.sparkSession
    clean_plays_schema = write_clean_plays(raw_plays, team_box, out)
    plays = read_written(spark, f"{out}/clean_plays", clean_plays_schema)
    participants = read_written(spark, f"{out}/participants", PARTICIPANTS)
    totals = op.opponent_box_score(plays, participants, team_box)
    spread_by_tournament(totals).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("tournament_id").parquet(f"{out}/opponent_box")
    return read_written(spark, f"{out}/opponent_box", OPPONENT_BOX).select(*OPPONENT_BOX_COLUMNS)


def game_box_scores(raw_plays: DataFrame, out: str) -> DataFrame:
    """Raw plays to the stored box score of every player in every game (``game_box``, by tournament).

    A rerun replaces the whole table.  Returns it as stored.
    """
    table = games.game_box_scores(op.latest_page_counts(raw_plays, "player"))
    path = f"{out}/game_box"
    by_tournament(table).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("tournament_id").parquet(path)
    return read_written(raw_plays.sparkSession, path, table.schema).select(*table.columns)


def _rows_per_tournament(df: DataFrame, output: str) -> DataFrame:
    return df.groupBy("tournament_id").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(output).alias("output"), "tournament_id", "rows")


def run_tournaments(tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Every tournament end to end: pages, box scores, play logs, opponent totals and reports.

    ``tables`` holds the stored tables by name (``tournaments``,
    ``snapshots``, ``box_rows``, ``game_links``, ``raw_plays``, ``team_box``,
    ``player_box``).  Each
    tournament comes from whichever source covers it: stored pages are
    extracted, earlier extracted rows are shaped, stored box scores are
    kept.  Writes under ``out``: the addresses of every listed tournament's
    pages for the next crawl (``page_urls``), the merged box-score tables and CSV files,
    per-game play logs, clean plays, opponent box scores, and the league-wide
    tables behind both scouting reports (``team_report/*``,
    ``player_report/*``).  Returns the rows written per output and
    tournament.
    """
    spark = tables["snapshots"].sparkSession
    snapshots = tables["snapshots"]
    links = written_once(all_game_links(snapshots, tables["game_links"], out), f"{out}/extracted/game_links")
    urls = written_once(pg.page_urls(tables["tournaments"], pg.extract_team_links(snapshots), links,
                                     last_listed_round(links, snapshots)), f"{out}/page_urls")
    box_rows = written_once(all_box_rows(snapshots, tables["box_rows"]), f"{out}/extracted/box_rows")
    bx.write_upserted(tables["player_box"], tables["team_box"], box_rows,
                      f"{out}/player_box", f"{out}/team_box")
    players = read_written(spark, f"{out}/player_box", PLAYER_BOX).select(*PLAYER_BOX_COLUMNS)
    teams = read_written(spark, f"{out}/team_box", TEAM_BOX).select(*TEAM_BOX_COLUMNS)

    plays = written_once(all_raw_plays(snapshots, tables["raw_plays"]), f"{out}/extracted/raw_plays")
    logs = write_game_logs(plays, files.game_titles(links), f"{out}/logs")
    opponents = opponent_box_from_logs(plays, teams, out)
    write_all_box_scores(players, teams, opponents, f"{out}/files")

    stats = tm.join_team_opponent(teams, opponents)
    ratings = tm.team_ratings(stats)
    team_tables = {
        "efficiency": tm.efficiency_table(ratings).join(tm.min_max_scale(ratings), tm.KEY),
        "pace": tm.pace_ranking(ratings),
        "shot_mix": tm.shot_mix(stats),
        "versus_league": tm.versus_league(tm.team_metrics(stats)),
    }
    summary = pl.player_summary(players)
    styles = PlayerStyles(players)
    player_tables = {
        "summary": summary,
        "heat": pl.player_heat_table(summary),
        "styles": styles.points(),
    }
    counts = [_rows_per_tournament(urls, "page_urls"), _rows_per_tournament(players, "player_box"), _rows_per_tournament(teams, "team_box"),
              _rows_per_tournament(opponents, "opponent_box"),
              logs.groupBy("kind").agg(F.count(F.lit(1)).alias("rows")).select(
                  F.concat(F.lit("logs/"), F.col("kind")).alias("output"),
                  F.lit(None).cast("string").alias("tournament_id"), "rows")]
    for group, tables_ in (("team_report", team_tables), ("player_report", player_tables)):
        for name, df in tables_.items():
            path = f"{out}/{group}/{name}"
            spread_by_tournament(df).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("tournament_id").parquet(path)
            counts.append(_rows_per_tournament(spark.read.parquet(path), f"{group}/{name}"))
    density_path = f"{out}/player_report/density"
    styles.density().write.mode("overwrite").parquet(density_path)
    counts.append(spark.read.parquet(density_path).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("player_report/density").alias("output"),
        F.lit(None).cast("string").alias("tournament_id"), "rows"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
