"""DataFrame operators: plays, lineups, opponents, teams, box scores, players, models."""
