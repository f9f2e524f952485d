"""Whole jobs on a few pages made up for the tests: what they write, and for which teams."""

import csv
import datetime as dt

from pyspark.sql import functions as F

from compare import data_dir
from hoopscope.plans import jobs
from hoopscope.sources.tables import read_table

SNAPSHOT = ("snapshot_id bigint, tournament_id string, kind string, url string, final_url string, round int, "
            "team_name string, game_id string, period_label string, button_idx int, html string, fetched_at timestamp")
SITE = "https://site.example/es/ngt/"
GAME = SITE + "game-center/s/a-b/TST01/1/"
NOW = dt.datetime(2025, 1, 1, 12)


def page(number, kind, html, **more):
    """A made-up stored page."""
    row = dict(snapshot_id=number, tournament_id="TST01", kind=kind, url=SITE, final_url=SITE + "?t=TST01", html=html, fetched_at=NOW) | more
    return tuple(row.get(f.split()[0]) for f in SNAPSHOT.split(", "))


def stat_row(cells, title="", total=""):
    """A made-up row of a statistics table."""
    label = f'<span class="complex-stat-table_totalValue__x">{total}</span>' if total else ""
    named = f' title="{title}"' if title else ""
    return ('<div role="row" class="complex-stat-table_row__x">' + label
            + "".join(f'<div role="cell"{named if n == 0 else ""} class="complex-stat-table_cell__x">{c}</div>' for n, c in enumerate(cells)) + "</div>")


def play(player, action):
    """A made-up play of the home team."""
    return ('<li><div class="play-by-play-content-list-item_block__x"><span class="play-by-play-content-list-item_timeText__x">09:00</span>'
            f'<div class="textBlock_left__x"><span class="play-by-play-info-text_name__x">{player}</span>'
            f'<span class="play-by-play-info-text_stat__x">{action}</span></div></div></li>')


def snapshots(spark):
    cards = "".join(f'<a class="teams-card_card__x" href="/{t}/roster"><b class="teams-card_name__x">{t}</b></a>' for t in ("Lions", "Tigers"))
    cells = ["4", "2", "1", "20:00", "10", "5/9", "0/1", "0/0", *["1"] * 11]
    stats = stat_row(["#"] * 19) + "".join(stat_row(cells, title=f"PLAYER {n}") for n in range(5)) + stat_row(cells, total="Totals")
    plays = '<ul class="play-by-play-content-list_list__x">' + play("ANNA", "Steal") + play("EVA", "Two Pointer") + "</ul>"
    return spark.createDataFrame([
        page(1, "teams", cards), page(2, "stats", stats, team_name="Lions"),
        page(3, "round", f'<a href="{GAME}"><span>Lions vs Tigers</span></a>', round=1),
        page(4, "plays", plays, game_id=GAME, period_label="1er Cuarto", button_idx=0)], SNAPSHOT)


def none_of(spark, name):
    return read_table(spark, data_dir("sf0.001"), name).limit(0)


def test_box_scores_from_pages(spark, tmp_path):
    rows = jobs.collect_box_scores(snapshots(spark), none_of(spark, "box_rows"), str(tmp_path)).collect()
    assert {(r.kind, r.team_name): r.rows for r in rows} == {
        ("player", "Lions"): 5, ("team", "Lions"): 1, ("player", "Tigers"): 0, ("team", "Tigers"): 0}
    players = spark.read.parquet(str(tmp_path / "player_box")).select("player", "pts", "fg2m", "fg2a").collect()
    assert sorted(map(tuple, players)) == [(f"PLAYER {n}", 10, 5, 9) for n in range(5)]


def test_play_logs_from_pages(spark, tmp_path):
    rows = jobs.collect_play_logs(snapshots(spark), none_of(spark, "game_links"), none_of(spark, "raw_plays"), str(tmp_path)).collect()
    assert {(r.kind, r.file_name, r.rows) for r in rows} == {("raw", "Lions_vs_Tigers.csv", 2), ("clean", "Lions_vs_Tigers.csv", 2)}
    text = {r.kind: list(csv.DictReader(open(r.path, encoding="utf-8"))) for r in rows}
    assert [r["player"] for r in text["raw"]] == ["ANNA", "EVA"]
    assert [r["player"] for r in text["clean"]] == ["EVA", "ANNA"]


def test_every_tournament_end_to_end(spark, tmp_path):
    names = ["tournaments", "snapshots", "box_rows", "game_links", "raw_plays", "team_box", "player_box"]
    tables = {n: read_table(spark, data_dir("sf0.001"), n) for n in names}
    found = jobs.run_tournaments(tables, str(tmp_path)).cache()
    listed = {r[0] for r in tables["tournaments"].select("tournament_id").distinct().collect()}
    assert listed <= {r[0] for r in found.where("output = 'page_urls'").select("tournament_id").collect()}
    totals = {r.output: r.n for r in found.groupBy("output").agg(F.sum("rows").alias("n")).collect()}
    assert totals["team_box"] == totals["opponent_box"] == totals["team_report/efficiency"] > 0
    assert totals["logs/raw"] >= totals["logs/clean"] > 0
