"""Assists, possessions and the flow of games against walking through every game play by play."""

from collections import defaultdict

import pytest

from compare import data_dir
from hoopscope.operators import sequences
from hoopscope.plans import clean, play_queries
from hoopscope.sources.tables import read_table

POINTS = {"2PM": 2, "3PM": 3, "FTM": 1}


def _games(spark, folder):
    games = defaultdict(list)
    for p in clean.coded_plays(read_table(spark, folder, "raw_plays")).where("kept").collect():
        games[p.game_id].append(p)
    return {game: sorted(plays, key=lambda p: p.seq) for game, plays in games.items()}


def _flow(scores):
    """Figures of one game from its scores, by comparing all points of the game."""
    points = [(0, 0), *scores]
    margins = [h - a for h, a in points]
    leads = [m > 0 for m in margins if m]
    def run(own, other):
        best = 0
        for i in range(len(points)):
            for j in range(i, len(points)):
                if points[j][other] != points[i][other]:
                    break
                best = max(best, points[j][own] - points[i][own])
        return best
    return (sum(a != b for a, b in zip(leads, leads[1:])), sum(b == 0 != a for a, b in zip(margins, margins[1:])),
            max(0, *margins), max(0, *[-m for m in margins]), run(0, 1), run(1, 0))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_equal_walking_through_games(spark, scale):
    folder = data_dir(scale)
    games = _games(spark, folder)
    flows, possessions, pairs, totals = {}, {}, defaultdict(lambda: [0, 0]), defaultdict(int)
    name = lambda p: (p.actor or "").strip() or "TEAM"
    for game, plays in games.items():
        flows[game] = _flow([(p.score_home, p.score_away) for p in plays])
        last, number = None, 0
        for p, after in zip(plays, [*plays[1:], None]):
            if p.action_code in sequences.ATTACKING and p.side is not None and p.side in (p.local, p.visitor):
                if last != (p.period_label, p.side):
                    last, number = (p.period_label, p.side), number + 1
                    possessions[game, number] = [p.side, p.period_label, p.seq, 0, 0, 0, ""]
                row = possessions[game, number]
                row[3:] = [p.seq, row[4] + 1, row[5] + POINTS.get(p.action_code, 0), p.action_code]
            if p.action_code in ("2PM", "3PM") and p.side is not None:
                helped = after and (after.action_code, after.side, after.period_label) == ("AST", p.side, p.period_label)
                pairs[p.tournament_id, p.side, name(after) if helped else "", name(p)][p.action_code == "3PM"] += 1
                totals[p.tournament_id, p.side, name(p)] += 1
    found = play_queries.game_flow(spark, folder).collect()
    assert {r.game_id: tuple(r)[2:] for r in found} == flows and len(found) == len(flows) > 0
    found = play_queries.possession_log(spark, folder).collect()
    assert {(r.game_id, r.possession): list(r)[3:] for r in found} == possessions and len(found) == len(possessions)
    found = play_queries.assist_network(spark, folder).collect()
    assert {tuple(r)[:4]: [r.fg2m, r.fg3m] for r in found} == dict(pairs) and any(r.passer for r in found)
    assert all(r.pts == 2 * r.fg2m + 3 * r.fg3m and abs(r.share - (r.fg2m + r.fg3m) / totals[r.tournament_id, r.team_name, r.scorer]) < 1e-12
               for r in found)
