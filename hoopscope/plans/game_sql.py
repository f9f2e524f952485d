"""Reference SQL (DuckDB dialect) for the game box scores, standings and checks counted from play-by-play."""

from hoopscope.plans.reference_sql import _WITH_CODED, _WITH_TEAMS

# The 18 counters of a group of coded plays, as aggregates.
_COUNTED = """
    count(*) FILTER (WHERE action_code = '2PM') AS fg2m, count(*) FILTER (WHERE action_code IN ('2PM', '2PA')) AS fg2a,
    count(*) FILTER (WHERE action_code = '3PM') AS fg3m, count(*) FILTER (WHERE action_code IN ('3PM', '3PA')) AS fg3a,
    count(*) FILTER (WHERE action_code = 'FTM') AS ftm, count(*) FILTER (WHERE action_code IN ('FTM', 'FTA')) AS fta,
    count(*) FILTER (WHERE action_code = 'OREB') AS oreb, count(*) FILTER (WHERE action_code = 'DREB') AS dreb,
    oreb + dreb AS reb, count(*) FILTER (WHERE action_code = 'AST') AS ast,
    count(*) FILTER (WHERE action_code = 'STL') AS stl, count(*) FILTER (WHERE action_code = 'TOV') AS tov,
    count(*) FILTER (WHERE action_code = 'BLK') AS blk, count(*) FILTER (WHERE action_code = 'BLKRec') AS blka,
    count(*) FILTER (WHERE action_code = 'PF') AS fc, count(*) FILTER (WHERE action_code IN ('PFRec', 'PFRecShot')) AS fd,
    2 * fg2m + 3 * fg3m + ftm AS pts,
    pts + reb + ast + stl + blk + fd - (fg2a + fg3a - fg2m - fg3m) - (fta - ftm) - tov - fc - blka AS pir"""

_NAMES = ["pts", "fg2m", "fg2a", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb", "ast", "stl", "tov", "blk",
          "blka", "fc", "fd", "pir"]

GAME_BOX_SCORES_SQL = _WITH_CODED + """,
named AS (
  SELECT tournament_id, game_id, side AS team_name, action_code,
         coalesce(nullif(regexp_replace(player, '^[\\s\\x{A0}]+|[\\s\\x{A0}]+$', '', 'g'), ''), 'TEAM') AS player
  FROM kept WHERE side IS NOT NULL
),
boxes AS (SELECT tournament_id, game_id, team_name, player,""" + _COUNTED + """
  FROM named GROUP BY ALL)
SELECT tournament_id, game_id, team_name, player, """ + ", ".join(_NAMES) + " FROM boxes"

TOURNAMENT_STANDINGS_SQL = _WITH_CODED + """,
finals AS (
  SELECT arg_max(tournament_id, seq) AS tournament_id, game_id, arg_max(local, seq) AS local,
         arg_max(visitor, seq) AS visitor, arg_max(home_score, seq) AS home_pts, arg_max(away_score, seq) AS away_pts
  FROM coded GROUP BY game_id
),
sides AS (
  SELECT tournament_id, local AS team_name, home_pts AS own, away_pts AS other FROM finals
  UNION ALL SELECT tournament_id, visitor, away_pts, home_pts FROM finals
),
totals AS (
  SELECT t.tournament_id, t.team_name, count(own) AS games, count(*) FILTER (WHERE own > other) AS wins,
         count(*) FILTER (WHERE own < other) AS losses, CAST(coalesce(sum(own), 0) AS BIGINT) AS pts_for,
         CAST(coalesce(sum(other), 0) AS BIGINT) AS pts_against
  FROM team_box t LEFT JOIN sides s USING (tournament_id, team_name) GROUP BY ALL
)
SELECT tournament_id, team_name,
       CAST(row_number() OVER (PARTITION BY tournament_id ORDER BY CAST(wins AS DOUBLE) / nullif(games, 0) DESC NULLS LAST,
            pts_for - pts_against DESC, team_name) AS INTEGER) AS rank,
       games, wins, losses, CAST(wins AS DOUBLE) / nullif(games, 0) AS win_pct, pts_for, pts_against
FROM totals"""

RECONCILE_TEAM_TOTALS_SQL = _WITH_TEAMS + """,
own AS (SELECT tournament_id, side AS team_name,""" + _COUNTED + """
  FROM kept WHERE side IS NOT NULL GROUP BY ALL),
played AS (SELECT tournament_id, team_name, count(*) AS gp FROM participants GROUP BY ALL),
figures AS (
""" + " UNION ALL\n".join(
    f"  SELECT t.tournament_id, t.team_name, '{c}' AS figure, t.{c} AS stored, coalesce(o.{c}, 0) AS counted "
    f"FROM team_box t LEFT JOIN {'played' if c == 'gp' else 'own'} o USING (tournament_id, team_name)"
    for c in ["gp", *_NAMES]) + """
)
SELECT *, counted - stored AS difference FROM figures"""

TEAM_HEAT_TABLE_SQL = _WITH_TEAMS + """,
long AS (
  SELECT tournament_id, team_name, unnest(['net', 'oer', 'der']) AS "column", unnest([net, oer, der]) AS value
  FROM ratings
),
heated AS (
  SELECT *, CASE WHEN value IS NULL THEN NULL WHEN max(value) OVER w = min(value) OVER w THEN 0.0
            ELSE (value - min(value) OVER w) / (max(value) OVER w - min(value) OVER w) END AS heat
  FROM long WINDOW w AS (PARTITION BY tournament_id, "column")
)
SELECT *, CASE "column" WHEN 'oer' THEN heat WHEN 'der' THEN 1 - heat END AS shade FROM heated"""
