"""Latest captures: rows move between tasks once, and crowded pages give the same plays."""

import datetime as dt

from hoopscope.operators import plays as pl
from hoopscope.schemas import RAW_PLAYS


def _rows():
    """Made-up plays: a page captured nine times with copies, and a page captured once."""
    row = lambda game, at, n: ("T", game, 0, n, "Lions", "Tigers", "1er Cuarto", "10:00", "ANNA", f"Foul {at}", "Lions", "", "",
                               dt.datetime(2025, 3, 1, at))
    return [row("g1", at, n) for at in range(1, 10) for n in (0, 1, 1)] + [row("g2", 1, 0), row("g2", 1, 0)]


def test_rows_are_dealt_once(spark, capsys):
    plays = spark.createDataFrame(_rows(), RAW_PLAYS)
    pl.order_plays(pl.code_plays(pl.latest_captures(plays))).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_crowded_pages(spark, monkeypatch):
    plays = spark.createDataFrame(_rows(), RAW_PLAYS)
    wanted = [("g1", 0, "Foul 9"), ("g1", 1, "Foul 9"), ("g2", 0, "Foul 1")]
    for most in (10_000, 5, 0):
        monkeypatch.setattr(pl, "CROWDED_PAGE", most)
        assert sorted((r.game_id, r.row_idx, r.action) for r in pl.latest_captures(plays).collect()) == wanted


def test_tasks_stay_small(spark, monkeypatch):
    monkeypatch.setattr(pl, "ROWS_PER_TASK", 2)
    plays = spark.createDataFrame(_rows(), RAW_PLAYS)
    assert pl.latest_captures(plays).rdd.getNumPartitions() == 15
