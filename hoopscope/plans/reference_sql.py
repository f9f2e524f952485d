"""Reference SQL (DuckDB dialect) stating what the play and team queries return.

Each constant is a complete query over views named after the stored tables
(``raw_plays``, ``team_box``, ``player_box``, ``box_rows``).  The tests run
it next to the Spark query and compare the rows; it is written
independently of the DataFrame code, as plain window and aggregate SQL.
"""

# The plays: latest capture of each (game, button) page, exact repeats once.
_PLAYS = """
plays AS (
  SELECT DISTINCT tournament_id, game_id, button_idx, row_idx, local, visitor, period, time,
         player, action, side, score_home, score_away, fetched_at
  FROM (SELECT *, max(fetched_at) OVER (PARTITION BY game_id, button_idx) AS latest
        FROM raw_plays) r
  WHERE fetched_at = latest
)"""

# Action code of a text: first phrase contained, in the dictionary's matching order.
_CODE = """CASE
    WHEN contains(coalesce({a}, ''), 'Missed Three Pointer') THEN '3PA'
    WHEN contains(coalesce({a}, ''), 'Missed Two Pointer') THEN '2PA'
    WHEN contains(coalesce({a}, ''), 'Missed Free Throw') THEN 'FTA'
    WHEN contains(coalesce({a}, ''), 'Three Pointer') THEN '3PM'
    WHEN contains(coalesce({a}, ''), 'Shot Rejected') THEN 'BLKRec'
    WHEN contains(coalesce({a}, ''), 'Two Pointer') THEN '2PM'
    WHEN contains(coalesce({a}, ''), 'Off Rebound') THEN 'OREB'
    WHEN contains(coalesce({a}, ''), 'Def Rebound') THEN 'DREB'
    WHEN contains(coalesce({a}, ''), 'TV Time Out') THEN 'TO'
    WHEN contains(coalesce({a}, ''), 'Free Throw') THEN 'FTM'
    WHEN contains(coalesce({a}, ''), 'Foul Drawn') THEN 'PFRec'
    WHEN contains(coalesce({a}, ''), 'Turnover') THEN 'TOV'
    WHEN contains(coalesce({a}, ''), 'Time Out') THEN 'TO'
    WHEN contains(coalesce({a}, ''), 'Rebound') THEN 'REB'
    WHEN contains(coalesce({a}, ''), 'Assist') THEN 'AST'
    WHEN contains(coalesce({a}, ''), 'Block') THEN 'BLK'
    WHEN contains(coalesce({a}, ''), 'Steal') THEN 'STL'
    WHEN contains(coalesce({a}, ''), 'Foul') THEN 'PF'
    WHEN contains(coalesce({a}, ''), 'Out') THEN 'OUT'
    WHEN contains(coalesce({a}, ''), 'In') THEN 'IN'
    ELSE 'UNKNOWN' END"""

_NUMBERED = """
numbered AS (
  SELECT p.*,
         CASE period WHEN '1er Cuarto' THEN 1 WHEN '2º Cuarto' THEN 2 WHEN '3er Cuarto' THEN 3
                     WHEN '4º Cuarto' THEN 4 WHEN 'Prórroga' THEN 5 END AS period_num,
         min(button_idx) OVER (PARTITION BY game_id, period) AS first_button,
         """ + _CODE.format(a="action") + """ AS raw_code,
         CASE WHEN player IS NULL OR player = '' THEN 'TEAM' ELSE player END AS actor,
         CASE WHEN side = local THEN 'home' ELSE 'away' END AS side_key
  FROM plays p
),
sequenced AS (
  SELECT n.*, CAST(row_number() OVER (PARTITION BY game_id ORDER BY coalesce(period_num, 99),
                first_button, period, button_idx DESC, row_idx DESC) AS INTEGER) AS seq
  FROM numbered n
),
coded AS (
  SELECT s.*,
    CAST(coalesce(last_value(CASE WHEN score_home <> '' THEN TRY_CAST(score_home AS INTEGER) END IGNORE NULLS)
      OVER (PARTITION BY game_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS INTEGER) AS home_score,
    CAST(coalesce(last_value(CASE WHEN score_away <> '' THEN TRY_CAST(score_away AS INTEGER) END IGNORE NULLS)
      OVER (PARTITION BY game_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS INTEGER) AS away_score,
    CASE WHEN raw_code = 'PFRec'
          AND lead(period) OVER (PARTITION BY game_id ORDER BY seq) = period
          AND lead(raw_code) OVER (PARTITION BY game_id ORDER BY seq) IN ('FTM', 'FTA')
          AND lead(player) OVER (PARTITION BY game_id ORDER BY seq) = actor
         THEN 'PFRecShot' ELSE raw_code END AS action_code
  FROM sequenced s
),
kept AS (
  SELECT * FROM coded
  WHERE action_code NOT IN ('IN', 'OUT') AND NOT (actor = 'TEAM' AND action_code = 'UNKNOWN')
)"""

_WITH_CODED = "WITH " + _PLAYS + "," + _NUMBERED

LATEST_CAPTURES_SQL = "WITH " + _PLAYS + " SELECT * FROM plays"

ORDER_PLAYS_SQL = _WITH_CODED + """
SELECT game_id, seq, period_num AS period, period AS period_label, button_idx, row_idx FROM coded"""

CLASSIFY_ACTIONS_SQL = "WITH " + _PLAYS + """
SELECT game_id, button_idx, row_idx, """ + _CODE.format(a="action") + """ AS action_code FROM plays"""

ATTRIBUTE_PLAYS_SQL = "WITH " + _PLAYS + """
SELECT game_id, button_idx, row_idx,
       CASE WHEN side = local THEN 'home' ELSE 'away' END AS side_key,
       CASE WHEN player IS NULL OR player = '' THEN 'TEAM' ELSE player END AS actor
FROM plays"""

FILL_SCORES_SQL = _WITH_CODED + """
SELECT game_id, seq, home_score AS score_home, away_score AS score_away FROM coded"""

MARK_SHOOTING_FOULS_SQL = _WITH_CODED + """
SELECT game_id, seq, action_code FROM coded"""

DROP_NON_PLAYS_SQL = _WITH_CODED + """
SELECT game_id, seq, action_code, actor FROM kept"""

GAME_FINAL_SCORES_SQL = _WITH_CODED + """
SELECT arg_max(tournament_id, seq) AS tournament_id, game_id,
       arg_max(local, seq) AS local, arg_max(visitor, seq) AS visitor,
       arg_max(home_score, seq) AS home_pts, arg_max(away_score, seq) AS away_pts,
       CAST(count(DISTINCT period) AS INTEGER) AS n_periods
FROM coded GROUP BY game_id"""

PLAY_LOG_AUDIT_SQL = _WITH_CODED + """,
stored AS (SELECT game_id, count(*) AS n_raw_rows, count(DISTINCT fetched_at) AS n_captures
           FROM raw_plays GROUP BY game_id),
facts AS (
  SELECT game_id, count(*) AS n_rows,
         count(*) FILTER (WHERE side IS NULL) AS n_null_side,
         count(*) FILTER (WHERE player IS NULL OR player = '') AS n_blank_player,
         count(*) FILTER (WHERE raw_code = 'UNKNOWN') AS n_unknown_action,
         count(*) FILTER (WHERE period NOT IN ('1er Cuarto', '2º Cuarto', '3er Cuarto', '4º Cuarto', 'Prórroga'))
           AS n_unknown_period
  FROM coded GROUP BY game_id),
labels AS (SELECT game_id, period FROM plays GROUP BY game_id, period HAVING count(DISTINCT button_idx) > 1),
shared AS (SELECT game_id, count(*) AS n_shared_labels FROM labels GROUP BY game_id)
SELECT s.game_id, s.n_raw_rows, s.n_captures, coalesce(f.n_rows, 0) AS n_rows,
       coalesce(f.n_null_side, 0) AS n_null_side, coalesce(f.n_blank_player, 0) AS n_blank_player,
       coalesce(f.n_unknown_action, 0) AS n_unknown_action,
       coalesce(f.n_unknown_period, 0) AS n_unknown_period,
       coalesce(sh.n_shared_labels, 0) AS n_shared_labels
FROM stored s LEFT JOIN facts f USING (game_id) LEFT JOIN shared sh USING (game_id)"""

_PARTICIPANTS = """,
participants AS (
  SELECT DISTINCT c.tournament_id, c.game_id, c.team_name, c.role
  FROM (SELECT tournament_id, game_id, local AS team_name, 'home' AS role FROM plays
        UNION ALL
        SELECT tournament_id, game_id, visitor AS team_name, 'away' AS role FROM plays) c
  WHERE EXISTS (SELECT 1 FROM team_box t
                WHERE t.tournament_id = c.tournament_id AND t.team_name = c.team_name)
),
against AS (
  SELECT p.tournament_id, p.team_name, k.game_id, k.seq, k.action_code
  FROM participants p JOIN kept k
    ON k.game_id = p.game_id AND k.tournament_id = p.tournament_id
   AND (k.side IS NULL OR k.side <> p.team_name)
),
counted AS (
  SELECT tournament_id, team_name,
    count(*) FILTER (WHERE action_code = '2PM') AS n2m, count(*) FILTER (WHERE action_code = '2PA') AS n2a,
    count(*) FILTER (WHERE action_code = '3PM') AS n3m, count(*) FILTER (WHERE action_code = '3PA') AS n3a,
    count(*) FILTER (WHERE action_code = 'FTM') AS nftm, count(*) FILTER (WHERE action_code = 'FTA') AS nfta,
    count(*) FILTER (WHERE action_code = 'OREB') AS noreb, count(*) FILTER (WHERE action_code = 'DREB') AS ndreb,
    count(*) FILTER (WHERE action_code = 'AST') AS nast, count(*) FILTER (WHERE action_code = 'STL') AS nstl,
    count(*) FILTER (WHERE action_code = 'TOV') AS ntov, count(*) FILTER (WHERE action_code = 'BLK') AS nblk,
    count(*) FILTER (WHERE action_code = 'BLKRec') AS nblka, count(*) FILTER (WHERE action_code = 'PF') AS npf,
    count(*) FILTER (WHERE action_code IN ('PFRec', 'PFRecShot')) AS nfd
  FROM against GROUP BY tournament_id, team_name
),
opp0 AS (
  SELECT t.tournament_id, t.team_name,
    coalesce(n2m, 0) AS opp_fg2m, coalesce(n2m + n2a, 0) AS opp_fg2a,
    coalesce(n3m, 0) AS opp_fg3m, coalesce(n3m + n3a, 0) AS opp_fg3a,
    coalesce(nftm, 0) AS opp_ftm, coalesce(nftm + nfta, 0) AS opp_fta,
    coalesce(noreb, 0) AS opp_oreb, coalesce(ndreb, 0) AS opp_dreb,
    coalesce(noreb + ndreb, 0) AS opp_reb, coalesce(nast, 0) AS opp_ast, coalesce(nstl, 0) AS opp_stl,
    coalesce(ntov, 0) AS opp_tov, coalesce(nblk, 0) AS opp_blk, coalesce(nblka, 0) AS opp_blka,
    coalesce(npf, 0) AS opp_fc, coalesce(nfd, 0) AS opp_fd
  FROM (SELECT DISTINCT tournament_id, team_name FROM team_box) t
  LEFT JOIN counted c USING (tournament_id, team_name)
),
opp1 AS (SELECT *, 2 * opp_fg2m + 3 * opp_fg3m + opp_ftm AS opp_pts FROM opp0),
opponent_box AS (
  SELECT tournament_id, team_name,
    CAST(opp_pts AS BIGINT) AS opp_pts, CAST(opp_fg2m AS BIGINT) AS opp_fg2m, CAST(opp_fg2a AS BIGINT) AS opp_fg2a,
    CAST(opp_fg3m AS BIGINT) AS opp_fg3m, CAST(opp_fg3a AS BIGINT) AS opp_fg3a, CAST(opp_ftm AS BIGINT) AS opp_ftm,
    CAST(opp_fta AS BIGINT) AS opp_fta, CAST(opp_oreb AS BIGINT) AS opp_oreb, CAST(opp_dreb AS BIGINT) AS opp_dreb,
    CAST(opp_reb AS BIGINT) AS opp_reb, CAST(opp_ast AS BIGINT) AS opp_ast, CAST(opp_stl AS BIGINT) AS opp_stl,
    CAST(opp_tov AS BIGINT) AS opp_tov, CAST(opp_blk AS BIGINT) AS opp_blk, CAST(opp_blka AS BIGINT) AS opp_blka,
    CAST(opp_fc AS BIGINT) AS opp_fc, CAST(opp_fd AS BIGINT) AS opp_fd,
    CAST(opp_pts + opp_reb + opp_ast + opp_stl + opp_blk + opp_fd - (opp_fg2a + opp_fg3a - opp_fg2m - opp_fg3m)
         - (opp_fta - opp_ftm) - opp_tov - opp_fc AS BIGINT) AS opp_pir
  FROM opp1
),
stats AS (
  SELECT t.tournament_id, t.team_name, t.gp, t.min, t.pts, t.fg2m, t.fg2a, t.fg3m, t.fg3a, t.ftm, t.fta,
         t.oreb, t.dreb, t.reb, t.ast, t.stl, t.tov, t.blk, t.blka, t.fc, t.fd, t.pir,
         o.* EXCLUDE (tournament_id, team_name)
  FROM team_box t JOIN opponent_box o USING (tournament_id, team_name)
),
rated AS (
  SELECT *, fg2a + fg3a AS fga, fg2m + fg3m AS fgm,
         (fg2a + fg3a) + CAST(0.44 AS DOUBLE) * fta + tov - oreb AS poss
  FROM stats
),
ratings AS (
  SELECT tournament_id, team_name,
    CASE WHEN regexp_full_match(min, '[0-9]+:[0-9]{2}')
         THEN CAST(split_part(min, ':', 1) AS DOUBLE) + CAST(split_part(min, ':', 2) AS DOUBLE) / 60.0 END AS minutes,
    fga, fgm, poss,
    CAST(poss AS DOUBLE) / nullif(CAST(gp AS DOUBLE), 0) AS pace,
    CAST(ftm AS DOUBLE) / nullif(CAST(fta AS DOUBLE), 0) AS ft_pct,
    CAST(pts AS DOUBLE) / nullif(poss, 0) AS oer,
    CAST(opp_pts AS DOUBLE) / nullif(poss, 0) AS der,
    CAST(pts AS DOUBLE) / nullif(poss, 0) - CAST(opp_pts AS DOUBLE) / nullif(poss, 0) AS net
  FROM rated
)"""

_WITH_TEAMS = _WITH_CODED + _PARTICIPANTS

GAME_PARTICIPANTS_SQL = _WITH_TEAMS + """
SELECT tournament_id, game_id, team_name, role FROM participants"""

PLAYS_AGAINST_SQL = _WITH_TEAMS + """
SELECT tournament_id, team_name, game_id, seq, action_code FROM against"""

OPPONENT_BOX_SCORE_SQL = _WITH_TEAMS + """
SELECT * FROM opponent_box"""

PERFORMANCE_INDEX_SQL = _WITH_TEAMS + """
SELECT tournament_id, team_name, opp_pir AS pir, opp_pir - opp_blka AS pir_standard FROM opponent_box"""

JOIN_TEAM_OPPONENT_SQL = _WITH_TEAMS + """
SELECT * FROM stats"""

TEAM_RATINGS_SQL = _WITH_TEAMS + """
SELECT * FROM ratings"""

OFFENSIVE_FOUR_FACTORS_SQL = _WITH_TEAMS + """
SELECT tournament_id, team_name,
  (fgm + 0.5 * fg3m) / nullif(CAST(fga AS DOUBLE), 0) AS efg_pct,
  CAST(fta AS DOUBLE) / nullif(fga, 0) AS fta_rate,
  CAST(oreb AS DOUBLE) / nullif(oreb + opp_dreb, 0) AS orb_pct,
  CAST(tov AS DOUBLE) / nullif(poss, 0) AS tov_pct
FROM rated"""

DEFENSIVE_FOUR_FACTORS_SQL = _WITH_TEAMS + """
SELECT tournament_id, team_name,
  (opp_fg2m + opp_fg3m + 0.5 * opp_fg3m) / nullif(CAST(opp_fg2a + opp_fg3a AS DOUBLE), 0) AS opp_efg_pct,
  CAST(opp_fta AS DOUBLE) / nullif(opp_fg2a + opp_fg3a, 0) AS opp_fta_rate,
  CAST(opp_oreb AS DOUBLE) / nullif(opp_oreb + dreb, 0) AS opp_orb_pct,
  CAST(opp_tov AS DOUBLE) / nullif(poss, 0) AS opp_tov_pct
FROM rated"""

SHOT_MIX_SQL = _WITH_TEAMS + """
SELECT tournament_id, team_name, 'offense' AS side,
  CAST(fg2a AS DOUBLE) / nullif(fg2a + fg3a + fta, 0) AS share_2pa,
  CAST(fg3a AS DOUBLE) / nullif(fg2a + fg3a + fta, 0) AS share_3pa,
  CAST(fta AS DOUBLE) / nullif(fg2a + fg3a + fta, 0) AS share_fta
FROM rated
UNION ALL
SELECT tournament_id, team_name, 'defense' AS side,
  CAST(opp_fg2a AS DOUBLE) / nullif(opp_fg2a + opp_fg3a + opp_fta, 0),
  CAST(opp_fg3a AS DOUBLE) / nullif(opp_fg2a + opp_fg3a + opp_fta, 0),
  CAST(opp_fta AS DOUBLE) / nullif(opp_fg2a + opp_fg3a + opp_fta, 0)
FROM rated"""

VERSUS_LEAGUE_SQL = _WITH_TEAMS + """,
metrics AS (
  SELECT tournament_id, team_name,
    CAST(fg2a AS DOUBLE) / nullif(fg2a + fg3a + fta, 0) AS off_share_2pa,
    CAST(fg3a AS DOUBLE) / nullif(fg2a + fg3a + fta, 0) AS off_share_3pa,
    CAST(fta AS DOUBLE) / nullif(fg2a + fg3a + fta, 0) AS off_share_fta,
    CAST(opp_fg2a AS DOUBLE) / nullif(opp_fg2a + opp_fg3a + opp_fta, 0) AS def_share_2pa,
    CAST(opp_fg3a AS DOUBLE) / nullif(opp_fg2a + opp_fg3a + opp_fta, 0) AS def_share_3pa,
    CAST(opp_fta AS DOUBLE) / nullif(opp_fg2a + opp_fg3a + opp_fta, 0) AS def_share_fta,
    (fgm + 0.5 * fg3m) / nullif(CAST(fga AS DOUBLE), 0) AS efg_pct,
    CAST(fta AS DOUBLE) / nullif(fga, 0) AS fta_rate,
    CAST(oreb AS DOUBLE) / nullif(oreb + opp_dreb, 0) AS orb_pct,
    CAST(tov AS DOUBLE) / nullif(poss, 0) AS tov_pct,
    (opp_fg2m + opp_fg3m + 0.5 * opp_fg3m) / nullif(CAST(opp_fg2a + opp_fg3a AS DOUBLE), 0) AS opp_efg_pct,
    CAST(opp_fta AS DOUBLE) / nullif(opp_fg2a + opp_fg3a, 0) AS opp_fta_rate,
    CAST(opp_oreb AS DOUBLE) / nullif(opp_oreb + dreb, 0) AS opp_orb_pct,
    CAST(opp_tov AS DOUBLE) / nullif(poss, 0) AS opp_tov_pct
  FROM rated
),
long AS (
  SELECT tournament_id, team_name,
    unnest(['off_share_2pa', 'off_share_3pa', 'off_share_fta', 'def_share_2pa', 'def_share_3pa', 'def_share_fta', 'efg_pct',
            'fta_rate', 'orb_pct', 'tov_pct', 'opp_efg_pct', 'opp_fta_rate', 'opp_orb_pct', 'opp_tov_pct']) AS metric,
    unnest([off_share_2pa, off_share_3pa, off_share_fta, def_share_2pa, def_share_3pa, def_share_fta, efg_pct,
            fta_rate, orb_pct, tov_pct, opp_efg_pct, opp_fta_rate, opp_orb_pct, opp_tov_pct]) AS value
  FROM metrics),
meaned AS (SELECT *, avg(value) OVER (PARTITION BY tournament_id, metric) AS league_mean FROM long)
SELECT tournament_id, team_name, metric, value, league_mean,
       CASE WHEN value IS NOT NULL AND league_mean <> 0 THEN (value - league_mean) / league_mean * 100 END
         AS pct_vs_league
FROM meaned"""

MIN_MAX_SCALE_SQL = _WITH_TEAMS + """
SELECT tournament_id, team_name,
  CASE WHEN oer IS NULL THEN NULL
       WHEN max(oer) OVER w = min(oer) OVER w THEN 0.0
       ELSE (oer - min(oer) OVER w) / (max(oer) OVER w - min(oer) OVER w) END AS oer_heat,
  CASE WHEN der IS NULL THEN NULL
       WHEN max(der) OVER w = min(der) OVER w THEN 0.0
       ELSE (der - min(der) OVER w) / (max(der) OVER w - min(der) OVER w) END AS der_heat
FROM ratings WINDOW w AS (PARTITION BY tournament_id)"""

EFFICIENCY_TABLE_SQL = _WITH_TEAMS + """
SELECT tournament_id, team_name,
  CAST(row_number() OVER (PARTITION BY tournament_id ORDER BY net DESC NULLS LAST, team_name) AS INTEGER) AS rank,
  oer, der, net
FROM ratings"""

NET_RATING_FROM_PLAYS_SQL = EFFICIENCY_TABLE_SQL

PACE_RANKING_SQL = _WITH_TEAMS + """
SELECT tournament_id, team_name,
  CAST(row_number() OVER (PARTITION BY tournament_id ORDER BY pace DESC NULLS LAST, team_name) AS INTEGER) AS rank,
  poss, pace
FROM ratings"""
