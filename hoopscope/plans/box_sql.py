"""Reference SQL (DuckDB dialect) stating what the box-score queries return.

Views are named after the stored tables (``box_rows``, ``team_box``,
``player_box``).  List positions are 1-based here: ``cells[2]`` is the
statistics page's GP cell.
"""

_TRIM = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _int(x: str) -> str:
    t = _TRIM.format(x=x)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END"


def _made(x: str) -> str:
    return (f"CASE len(string_split({x}, '/')) WHEN 1 THEN {_int(x)} "
            f"WHEN 2 THEN {_int(f'string_split({x}, chr(47))[1]')} END")


def _attempted(x: str) -> str:
    return f"CASE WHEN len(string_split({x}, '/')) = 2 THEN {_int(f'string_split({x}, chr(47))[2]')} END"


_CLASSIFIED = """
classified AS (
  SELECT tournament_id, team_name, fetched_at, row_pos,
         CASE WHEN is_team THEN 'team' ELSE 'player' END AS kind,
         CASE WHEN is_team THEN 'TOTALS' ELSE name END AS player_name,
         cells
  FROM (
    SELECT b.*,
           coalesce(lower(""" + _TRIM.format(x="total_label") + """) = 'totals', false) AS is_team,
           """ + _TRIM.format(x="title") + """ AS name,
           len(list_filter(cells, lambda c: coalesce(""" + _TRIM.format(x="c") + """, '') <> '')) = 0
             AS all_blank
    FROM box_rows b
  ) r
  WHERE is_team OR (name IS NOT NULL AND name <> '' AND name <> 'UNKNOWN' AND NOT all_blank)
)"""

CLASSIFY_BOX_ROWS_SQL = "WITH " + _CLASSIFIED + " SELECT * FROM classified"

_COUNTER_CELLS = (
    _int("cells[5]") + " AS pts, "
    + _made("cells[6]") + " AS fg2m, " + _attempted("cells[6]") + " AS fg2a, "
    + _made("cells[7]") + " AS fg3m, " + _attempted("cells[7]") + " AS fg3a, "
    + _made("cells[8]") + " AS ftm, " + _attempted("cells[8]") + " AS fta, "
    + ", ".join(f"{_int(f'cells[{i + 9}]')} AS {name}" for i, name in enumerate(
        ["oreb", "dreb", "reb", "ast", "stl", "tov", "blk", "blka", "fc", "fd", "pir"]))
)

_PLAYER_SHAPED = ("SELECT tournament_id, team_name, player_name AS player, "
                  + _int("cells[2]") + " AS gp, " + _int("cells[3]") + " AS gs, cells[4] AS min, "
                  + _COUNTER_CELLS + ", fetched_at, row_pos FROM classified WHERE kind = 'player'")

_TEAM_SHAPED = ("SELECT tournament_id, team_name, " + _int("cells[2]") + " AS gp, cells[4] AS min, "
                + _COUNTER_CELLS + ", fetched_at, row_pos FROM classified WHERE kind = 'team'")

_PLAYER_COLUMNS = ("tournament_id, team_name, player, gp, gs, min, pts, fg2m, fg2a, fg3m, fg3a, "
                   "ftm, fta, oreb, dreb, reb, ast, stl, tov, blk, blka, fc, fd, pir")
_TEAM_COLUMNS = _PLAYER_COLUMNS.replace("player, ", "").replace("gs, ", "")

PLAYER_BOX_SCORE_SQL = ("WITH " + _CLASSIFIED + ", shaped AS (" + _PLAYER_SHAPED + ") SELECT "
                        + _PLAYER_COLUMNS + " FROM shaped")

TEAM_BOX_SCORE_SQL = ("WITH " + _CLASSIFIED + ", shaped AS (" + _TEAM_SHAPED + ") SELECT "
                      + _TEAM_COLUMNS + " FROM shaped")

_CHECKS = [
    ("pts_sum", "pts = 2 * fg2m + 3 * fg3m + ftm"),
    ("reb_sum", "reb = oreb + dreb"),
    ("made_le_attempted", "fg2m <= fg2a AND fg3m <= fg3a AND ftm <= fta"),
    ("gp_positive", "gp > 0"),
    ("min_format", "regexp_full_match(min, '[0-9]+(:[0-9]{2})+')"),
]

VALIDATE_BOX_SCORES_SQL = """
WITH rows AS (
  SELECT 'team' AS source, tournament_id, team_name, CAST(NULL AS VARCHAR) AS player,
         gp, min, pts, fg2m, fg2a, fg3m, fg3a, ftm, fta, oreb, dreb, reb
  FROM (SELECT DISTINCT * FROM team_box)
  UNION ALL
  SELECT 'player', tournament_id, team_name, player,
         gp, min, pts, fg2m, fg2a, fg3m, fg3a, ftm, fta, oreb, dreb, reb
  FROM (SELECT DISTINCT * FROM player_box)
)
""" + "UNION ALL\n".join(
    f"SELECT source, tournament_id, team_name, player, '{name}' AS \"check\" FROM rows "
    f"WHERE NOT coalesce({cond}, false)\n" for name, cond in _CHECKS)

UPSERT_PLAYER_BOX_SQL = "WITH " + _CLASSIFIED + ", shaped AS (" + _PLAYER_SHAPED + """),
usable AS (
  SELECT tournament_id, team_name, fetched_at FROM (SELECT DISTINCT * FROM box_rows)
  GROUP BY ALL HAVING count(*) > 5
),
newest AS (
  SELECT tournament_id, team_name, max(fetched_at) AS newest
  FROM usable SEMI JOIN shaped USING (tournament_id, team_name, fetched_at) GROUP BY ALL
),
page AS (
  SELECT s.* FROM shaped s JOIN newest n USING (tournament_id, team_name)
  WHERE s.fetched_at = n.newest
  QUALIFY row_number() OVER (PARTITION BY tournament_id, team_name, player ORDER BY row_pos) = 1
)
SELECT """ + _PLAYER_COLUMNS + """ FROM (SELECT DISTINCT * FROM player_box) p
ANTI JOIN newest USING (tournament_id, team_name)
UNION ALL
SELECT """ + _PLAYER_COLUMNS + """ FROM page
"""
