"""Game box scores, standings, reconciled totals and ratings by players on court, on stored and odd tables."""

import os

import pytest

from compare import data_dir
from hoopscope.operators import games
from hoopscope.plans import  jobs
from hoopscope.schemas import TEAM_BOX

FOLDERS = ["sf0.001", "odd"]


def _folder(name):
    return os.path.join(os.path.dirname(data_dir("sf0.001")), name)


PLAYS = ("tournament_id string, game_id string, button_idx int, row_idx int, local string, visitor string, period string, "
         "time string, player string, action string, side string, score_home string, score_away string, fetched_at timestamp")


def _plays(spark, rows, captured="2025-01-01"):
    """Made-up plays of one game, given as (player, action, side)."""
    import datetime as dt
    at = dt.datetime.fromisoformat(captured)
    return spark.createDataFrame(
        [("T", "g", 0, len(rows) - n, "Lions", "Tigers", "1er Cuarto", "05:00", player, action, side, "", "", at)
         for n, (player, action, side) in enumerate(rows)], PLAYS)


def test_game_box_keeps_one_row_per_name_and_replaces_on_rerun(spark, tmp_path):
    rows = [("ANNA", "Two Pointer", "Lions"), ("ANNA ", "Assist", "Lions"), ("BEA", "TV Time Out", "Lions"),
            (None, "Turnover", "Tigers"), (" ", "Steal", "Tigers"), ("", "Jump Ball", "Tigers"), ("CARA", "In", "Tigers"),
            ("DORA", "Jump Ball", "Tigers"), ("EVA", "Two Pointer", None)]
    plays = _plays(spark, rows).unionAll(_plays(spark, rows, "2025-01-02"))  # the game was captured twice
    jobs.game_box_scores(plays.limit(3), str(tmp_path))
    found = {(r.team_name, r.player): r for r in jobs.game_box_scores(plays, str(tmp_path)).collect()}
    assert set(found) == {("Lions", "ANNA"), ("Lions", "BEA"), ("Tigers", "TEAM"), ("Tigers", "DORA")}
    anna, team = found["Lions", "ANNA"], found["Tigers", "TEAM"]
    assert (anna.pts, anna.fg2a, anna.ast, anna.pir) == (2, 1, 1, 3)
    assert (team.tov, team.stl, team.pir) == (1, 1, 0)
    assert sum(found["Lions", "BEA"][4:]) == 0


def test_standings_rank_teams_without_games_last(spark):
    finals = spark.createDataFrame(
        [("T", "1", "A", "B", 60, 50), ("T", "2", "B", "C", 40, 40), ("T", "3", "A", "Unlisted", 30, 50), ("U", "4", "A", "B", 1, 2)],
        "tournament_id string, game_id string, local string, visitor string, home_pts int, away_pts int")
    teams = spark.createDataFrame([("T", name, 0, None, *[0] * 18) for name in "DCBA"], TEAM_BOX)
    found = games.tournament_standings(finals, teams).orderBy("rank").collect()
    assert [tuple(r)[1:] for r in found] == [
        ("A", 1, 2, 1, 1, 0.5, 90, 100), ("C", 2, 1, 0, 0, 0.0, 40, 40), ("B", 3, 2, 0, 1, 0.0, 90, 100),
        ("D", 4, 0, 0, 0, None, 0, 0)]


def _figures(plays, team):
    """Points for and against and possessions of some plays, added up one by one."""
    points = {"2PM": 2, "3PM": 3, "FTM": 1}
    attempts = {"2PM": 1, "2PA": 1, "3PM": 1, "3PA": 1, "FTM": 0.44, "FTA": 0.44, "TOV": 1, "OREB": -1}
    own = [p.action_code for p in plays if p.side == team]
    other = [p.action_code for p in plays if p.side != team]
    return (sum(points.get(c, 0) for c in own), sum(points.get(c, 0) for c in other), sum(attempts.get(c, 0) for c in own))
