"""How often plays move between tasks and are sorted there: once, dealt by game, whatever is looked up for them."""

import datetime as dt

import pytest

from hoopscope.operators import  opponents as op, sequences
from hoopscope.operators.plays import _dealt_by_game, code_plays, latest_captures
from hoopscope.schemas import RAW_PLAYS


@pytest.fixture
def plays(spark):
    """Made-up plays of one game: a page captured twice, the teams misnamed at first."""
    row = lambda n, hour, local, time, action: ("T", "g1", 0, n, local, "Tigers", "1er Cuarto", time, "ANNA", action, "Lions", "", "",
                                                dt.datetime(2025, 3, 1, hour))
    return spark.createDataFrame([row(0, 9, "home", "09:00", "Falta"), row(1, 10, "Lions", "09:30", "Rebote"),
                                  row(0, 10, "Lions", "", "Rebote"), row(0, 10, "Lions", "", "Rebote")], RAW_PLAYS)


@pytest.fixture
def teams(spark):
    return spark.createDataFrame([("T", "Lions"), ("T", "Tigers"), ("U", "Lions")], "tournament_id string, team_name string")


def test_page_teams_hold_one_row_per_page(plays, teams):
    found = op.latest_page_teams(plays)
    assert [(r.local, r.visitor) for r in found.collect()] == [("Lions", "Tigers")]
    by_counts = op.game_participants(op.latest_page_counts(plays), teams)
    assert sorted(op.game_participants(found, teams).collect()) == sorted(by_counts.collect())


def test_participants_move_no_play(plays, teams, capsys):
    participants = op.game_participants(op.latest_page_teams(plays), teams).localCheckpoint()
    coded = code_plays(latest_captures(plays))
    against = op.plays_against(coded, participants)
    assert sorted((r.team_name, r.seq) for r in against.collect()) == [("Tigers", 1), ("Tigers", 2)]
    capsys.readouterr()
    against.hint("merge").explain()
    # One for the plays, at most one for the few participants.
    assert capsys.readouterr().out.count("Exchange hashpartitioning") <= 2


def test_many_plays_are_streamed_into_files(plays):
    # Above 200 partitions a task would hold all rows it deals in memory.
    assert 100 < _dealt_by_game(plays, 250_000_000).rdd.getNumPartitions() <= 200


def test_scoring_runs_need_no_order_of_their_own(plays, capsys):
    sequences.game_flow(code_plays(latest_captures(plays)).where("kept")).explain()
    # Captures, period labels, the order of play, and the numbers that order gave.
    assert capsys.readouterr().out.count("Sort [") == 4
