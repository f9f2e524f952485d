"""Reference SQL (DuckDB dialect) stating what the player queries return.

Each constant is a complete query over views named after the stored tables
(``team_box``, ``player_box``).  The tests run it next to the Spark query and
compare the rows.
"""

# One row per player: stored repeats of a row are exact copies.
_PB = "pb AS (SELECT DISTINCT * FROM player_box)"

# Base-60 minutes of a text: every ':'-separated part an integer, the last
# one seconds; anything else NULL.
_BASE60 = """CASE WHEN {m} IS NOT NULL
      AND len(list_filter(string_split({m}, ':'), lambda p: NOT regexp_full_match(p, '[+-]?[0-9]+'))) = 0
    THEN list_reduce(list_transform(string_split({m}, ':'), lambda p: CAST(p AS DOUBLE)),
                     lambda a, b: a * 60 + b) / 60 END"""

_COUNTERS = ["pts", "fg2m", "fg2a", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb",
             "ast", "stl", "tov", "blk", "blka", "fc", "fd", "pir"]

_PER_GAME_SELECT = (
    "tournament_id, team_name, player, gp, ("
    + _BASE60.format(m="min") + ") / nullif(CAST(gp AS DOUBLE), 0) AS min_pg, "
    + ", ".join(f"CAST({c} AS DOUBLE) / nullif(gp, 0) AS {c}_pg" for c in _COUNTERS)
)

_PG = "pg AS (SELECT " + _PER_GAME_SELECT + ", oreb, dreb FROM pb)"

WITH_MINUTES_SQL = """
SELECT 'team' AS source, tournament_id, team_name, CAST(NULL AS VARCHAR) AS player, min,
       CASE WHEN regexp_full_match(min, '[0-9]+:[0-9]{2}')
            THEN CAST(split_part(min, ':', 1) AS DOUBLE) + CAST(split_part(min, ':', 2) AS DOUBLE) / 60
       END AS minutes
FROM (SELECT DISTINCT * FROM team_box)
UNION ALL
SELECT 'player', tournament_id, team_name, player, min, """ + _BASE60.format(m="min") + """
FROM (SELECT DISTINCT * FROM player_box)
"""

PER_GAME_SQL = "WITH " + _PB + " SELECT " + _PER_GAME_SELECT + " FROM pb"

_EFF = """
eff AS (
  SELECT pg.*,
         fg2a_pg + fg3a_pg + 0.44::DOUBLE * fta_pg + tov_pg AS poss_raw
  FROM pg
),
effr AS (
  SELECT eff.*,
         coalesce(poss_raw, 0) AS poss,
         coalesce(pts_pg / (poss_raw + 1e-6), 0) AS oer,
         coalesce((fg2m_pg + 0.5 * fg3m_pg) / (fg2a_pg + fg3a_pg + 1e-6), 0) AS efg_pct,
         coalesce((fg2m_pg + 1.5 * fg3m_pg) / (fg2a_pg + fg3a_pg + 1e-6), 0) AS efg_pct_standard,
         coalesce(fta_pg / (fg2a_pg + fg3a_pg + 1e-6), 0) AS fta_rate,
         coalesce(CAST(oreb AS DOUBLE) / (oreb + dreb + 1e-6), 0) AS orb_pct,
         coalesce(tov_pg / (poss_raw + 1e-6), 0) AS tov_pct
  FROM eff
)"""

PLAYER_EFFICIENCY_SQL = "WITH " + _PB + ", " + _PG + ", " + _EFF + """
SELECT tournament_id, team_name, player, poss, oer, efg_pct, efg_pct_standard, fta_rate,
       orb_pct, tov_pct
FROM effr
"""

_SUMMARY_PG = ["pts", "fg2m", "fg2a", "fg3m", "fg3a", "ftm", "fta", "ast", "stl", "tov", "fc",
               "fd", "pir"]
_SUMMARY_EFF = ["poss", "oer", "efg_pct", "fta_rate", "orb_pct", "tov_pct"]

_SUMMARY = ("summary AS (SELECT tournament_id, team_name, player, "
            "CAST(row_number() OVER (PARTITION BY tournament_id, team_name "
            "ORDER BY oer DESC, player) AS INTEGER) AS rank, gp, "
            "round_even(coalesce(min_pg, 0) * 10, 0) / 10 AS min, "
            + ", ".join(f"round_even(coalesce({c}_pg, 0) * 100, 0) / 100 AS {c}" for c in _SUMMARY_PG)
            + ", "
            + ", ".join(f"round_even({c} * 1000, 0) / 1000 AS {c}" for c in _SUMMARY_EFF)
            + " FROM effr)")

PLAYER_SUMMARY_SQL = ("WITH " + _PB + ", " + _PG + ", " + _EFF + ", " + _SUMMARY
                      + " SELECT * FROM summary")

_HEAT_COLUMNS = ["gp", "min"] + _SUMMARY_PG + _SUMMARY_EFF

PLAYER_HEAT_TABLE_SQL = ("WITH " + _PB + ", " + _PG + ", " + _EFF + ", " + _SUMMARY + """,
long AS (
  """ + "\n  UNION ALL ".join(
    f"SELECT tournament_id, team_name, player, '{c}' AS \"column\", CAST({c} AS DOUBLE) AS v FROM summary"
    for c in _HEAT_COLUMNS) + """
),
bounds AS (
  SELECT long.*,
         min(v) OVER (PARTITION BY tournament_id, team_name, "column") AS lo,
         max(v) OVER (PARTITION BY tournament_id, team_name, "column") AS hi
  FROM long
)
SELECT tournament_id, team_name, player, "column",
       CASE WHEN hi = lo THEN 0.0 ELSE (v - lo) / (hi - lo + 1e-6) END AS heat
FROM bounds
""")

_FEATURES = [f"{c}_pg" for c in _COUNTERS] + ["min_pg", "gp"]

_FEAT = ("feat AS (" + "\n  UNION ALL ".join(
    f"SELECT tournament_id, team_name, player, '{f}' AS feature, "
    f"coalesce(CAST({f} AS DOUBLE), 0) AS value FROM pg" for f in _FEATURES) + ")")

PLAYER_FEATURES_SQL = "WITH " + _PB + ", " + _PG + ", " + _FEAT + " SELECT * FROM feat"

STANDARDIZE_SQL = "WITH " + _PB + ", " + _PG + ", " + _FEAT + """,
moments AS (
  SELECT feat.*, avg(value) OVER (PARTITION BY feature) AS mu,
         stddev_pop(value) OVER (PARTITION BY feature) AS sd
  FROM feat
)
SELECT tournament_id, team_name, player, feature,
       CASE WHEN sd = 0 THEN 0.0 ELSE (value - mu) / sd END AS z
FROM moments
"""
