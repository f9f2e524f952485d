"""Adjusted ratings, minutes, name matches and crawl gaps against plain loops and dense solutions."""

import os
from collections import defaultdict

import numpy as np
import pytest

from compare import data_dir
from hoopscope.operators import audit, matches
from hoopscope.plans import team_queries
from hoopscope.sources.tables import read_table

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def path(request):
    return os.path.join(os.path.dirname(data_dir("sf0.001")), request.param)


def _names(listed):
    return {n.strip() for n in listed} - {"", "TEAM"}


@pytest.fixture(scope="module")
def listed(spark, path):
    return {(r.tournament_id, r.team_name) for r in read_table(spark, path, "team_box").collect()}


def test_schedule_adjusted_ratings_solve_the_least_squares(spark, path, listed):
    games = defaultdict(list)
    for g in audit.game_final_scores(read_table(spark, path, "raw_plays")).collect():
        if g.local != g.visitor and {(g.tournament_id, g.local), (g.tournament_id, g.visitor)} <= listed:
            games[g.tournament_id].append((g.local, g.visitor, g.home_pts - g.away_pts))
    found = {(r.tournament_id, r.team_name): r for r in team_queries.schedule_adjusted_ratings(spark, path).collect()}
    assert set(found) == listed and games
    for tournament, played in games.items():
        teams = sorted({t for g in played for t in g[:2]})
        design = np.array([[(t == home) - (t == away) for t in teams] for home, away, _ in played], float)
        want = np.linalg.lstsq(design, np.array([m for *_, m in played], float), rcond=None)[0]
        assert np.allclose([found[tournament, t].rating for t in teams], want, atol=1e-7)
    for (tournament, team), r in found.items():
        margins = [m if team == home else -m for home, away, m in games[tournament] if team in (home, away)]
        assert r.games == len(margins)
        assert (r.avg_margin, r.rating, r.schedule) == (None, None, None) if not margins else abs(r.avg_margin - np.mean(margins)) < 1e-9


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a != b and a[at + (len(a) == len(b)):] == b[at + 1:]


def _brute_matches(players):
    plain = {p: matches.plain_name(p[2]) for p in players if p[2] is not None}
    by_name = defaultdict(list)
    for p, name in plain.items():
        by_name[name].append(p)
    names = sorted(set(by_name) - {""})
    near = [(a, a, 0) for a in names] + [(a, b, 1) for a in names for b in names if abs(len(a) - len(b)) < 2 and _one_edit(a, b)]
    return {(*p, *q, edits) for a, b, edits in near for p in by_name[a] for q in by_name[b] if p[0] < q[0]}


def test_matches_of_odd_names(spark):
    # Made-up names: accents, swapped letters, emoji, one letter, nothing left, repeated rows.
    names = ["ÁNA LÓPEZ", "Ana Lopez", "ANA-LOPES", "ANA LPOEZ", "ana lope", "𝒜na López", "A", "B", "'-", "", None, "ﬁna", "FINA", "AA", "😀A"]
    players = [(t, "Lions", name) for t in ("T1", "T2", "T3") for name in names] * 2
    found = [tuple(r) for r in matches.player_matches(
        spark.createDataFrame(players, "tournament_id string, team_name string, player string")).collect()]
    assert len(found) == len(set(found)) and set(found) == _brute_matches(set(players))
    assert ("T1", "Lions", "A", "T2", "Lions", "B", 1) in found
    assert not any({r[2], r[5]} == {"Ana Lopez", "ANA LPOEZ"} for r in found)
