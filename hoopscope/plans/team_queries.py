"""Team queries: opponent box scores, ratings, Four Factors and rankings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopscope.operators import adjusted, audit, games, opponents as op, teams as tm
from hoopscope.plans import clean
from hoopscope.sources.tables import read_table


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "raw_plays"), read_table(spark, folder, "team_box")


def opponent_box_from_plays(raw_plays: DataFrame, team_box: DataFrame) -> DataFrame:
    """Opponent box score straight from raw plays.

    Only the action code and the side matter for the totals, so the plays
    are counted per latest page capture without ordering them or building
    lineups.  Rows dropped from the clean plays (substitutions and
    unidentified team rows) count toward nothing, and a drawn foul counts
    toward fouls drawn whether or not it is a shooting foul, so the totals
    equal those of the clean plays.
    """
    return op.opponent_box_from_page_counts(op.latest_page_counts(raw_plays), team_box)


def team_stats_from_plays(raw_plays: DataFrame, team_box: DataFrame) -> DataFrame:
    """Own box score joined with the opponent box score, one row per team."""
    return tm.join_team_opponent(team_box, opponent_box_from_plays(raw_plays, team_box))


def _team_stats(spark: SparkSession, folder: str) -> DataFrame:
    return team_stats_from_plays(*_tables(spark, folder))


def game_participants(spark: SparkSession, folder: str) -> DataFrame:
    """The two listed teams of every game, from the team names of its latest page captures."""
    raw, teams = _tables(spark, folder)
    return op.game_participants(op.latest_page_teams(raw), teams)


def plays_against(spark: SparkSession, folder: str) -> DataFrame:
    """Each participant with the kept plays its opponents made."""
    raw, teams = _tables(spark, folder)
    participants = op.game_participants(op.latest_page_teams(raw), teams)
    return op.plays_against(clean.coded_plays(raw).where("kept"), participants)


def opponent_box_score(spark: SparkSession, folder: str) -> DataFrame:
    """What each team allowed, counted from the play codes of the latest captures."""
    return opponent_box_from_plays(*_tables(spark, folder))


def performance_index(spark: SparkSession, folder: str) -> DataFrame:
    """PIR of the opponent totals, scraped and standard forms."""
    return op.performance_index(opponent_box_from_plays(*_tables(spark, folder)))


def join_team_opponent(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's box score followed by what it allowed."""
    return _team_stats(spark, folder)


def team_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Possessions, pace, FT% and ratings of every team."""
    return tm.team_ratings(_team_stats(spark, folder))


def offensive_four_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Offensive Four Factors of every team."""
    return tm.offensive_four_factors(_team_stats(spark, folder))


def defensive_four_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Four Factors every team allowed."""
    return tm.defensive_four_factors(_team_stats(spark, folder))


def shot_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Attempt shares taken and allowed."""
    return tm.shot_mix(_team_stats(spark, folder))


def versus_league(spark: SparkSession, folder: str) -> DataFrame:
    """Shot mix and Four Factors against the tournament's average team."""
    return tm.versus_league(tm.team_metrics(_team_stats(spark, folder)))


def min_max_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Heat of offensive and defensive rating within each tournament."""
    return tm.min_max_scale(tm.team_ratings(_team_stats(spark, folder)))


def team_heat_table(spark: SparkSession, folder: str) -> DataFrame:
    """Heat and colour depth of every figure in the efficiency table of each tournament."""
    return tm.team_heat_table(efficiency_table(spark, folder))


def tournament_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Standings of every tournament from the final scores of its games."""
    raw, teams = _tables(spark, folder)
    return games.tournament_standings(audit.game_final_scores(raw), teams)


def schedule_adjusted_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every team rated by its score margins and the strength of the opponents it met."""
    raw, teams = _tables(spark, folder)
    return adjusted.schedule_adjusted_ratings(audit.game_final_scores(raw), teams)


def reconcile_team_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Every team's stored totals against those counted from its play-by-play: missing games and wrong figures."""
    raw, teams = _tables(spark, folder)
    counts = op.latest_page_counts(raw)
    return games.reconcile_team_totals(teams, counts, op.game_participants(counts, teams))


def efficiency_table(spark: SparkSession, folder: str) -> DataFrame:
    """Teams ranked by net rating in each tournament."""
    return tm.efficiency_table(tm.team_ratings(_team_stats(spark, folder)))


def net_rating_from_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Which teams have the best net rating: raw plays and team totals to the ranked table."""
    return efficiency_table(spark, folder)


def pace_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Teams ranked by possessions per game in each tournament."""
    return tm.pace_ranking(tm.team_ratings(_team_stats(spark, folder)))


def default_focus(ratings: DataFrame) -> tuple[str, str]:
    """The team to scout when none is named: the best net rating of the first tournament."""
    top = (tm.efficiency_table(ratings).where(F.col("rank") == 1)
           .orderBy("tournament_id").select("tournament_id", "team_name").first())
    return (top[0], top[1]) if top else ("", "")


def focus_team(spark: SparkSession, folder: str, tournament_id: str | None = None,
               team_name: str | None = None) -> DataFrame:
    """Flag the scouted team among every team's ratings."""
    ratings = tm.team_ratings(_team_stats(spark, folder))
    if tournament_id is None or team_name is None:
        tournament_id, team_name = default_focus(ratings)
    return tm.focus_team(ratings, tournament_id, team_name).select(
        "tournament_id", "team_name", "is_focus")


def team_report(team_stats: DataFrame, tournament_id: str, team_name: str) -> dict[str, DataFrame]:
    """Tables of the team report: the focus team's tournament, with the team flagged.

    ``efficiency`` and ``pace`` rank every team of the tournament;
    ``shot_mix`` holds attempt shares taken and allowed; ``versus_league``
    compares the focus team's shot mix and Four Factors with the
    tournament's average team.  League figures use every team before the
    focus filter is applied.
    """
    ratings = tm.team_ratings(team_stats)
    in_tournament = F.col("tournament_id") == F.lit(tournament_id)

    def flagged(df: DataFrame) -> DataFrame:
        return tm.focus_team(df.where(in_tournament), tournament_id, team_name)

    return {
        "efficiency": flagged(tm.efficiency_table(ratings).join(
            tm.min_max_scale(ratings), tm.KEY)),
        "pace": flagged(tm.pace_ranking(ratings)),
        "shot_mix": flagged(tm.shot_mix(team_stats)),
        "versus_league": flagged(tm.versus_league(tm.team_metrics(team_stats))),
    }


def team_scouting_report(spark: SparkSession, folder: str, tournament_id: str | None = None,
                         team_name: str | None = None) -> DataFrame:
    """The report on the focus team's tournament as one long table, the team's own rows flagged.

    Sections: ``efficiency`` (ratings and their heat; rank by net rating),
    ``pace`` (rank by pace), ``shot_mix`` (shot shares, each metric
    prefixed with its side) and ``versus_league`` (each
    metric with the league mean and the percentage difference).
    """
    stats = _team_stats(spark, folder)
    if tournament_id is None or team_name is None:
        tournament_id, team_name = default_focus(tm.team_ratings(stats))
    report = team_report(stats, tournament_id, team_name)
    columns = [*tm.KEY, "is_focus", "section", "metric", "value", "league_mean", "pct_vs_league", "rank"]
    empty = {"league_mean": "double", "pct_vs_league": "double", "rank": "int"}

    def long(section: str, df: DataFrame) -> DataFrame:
        if "metric" not in df.columns:
            ids = [c for c in df.columns if c in (*tm.KEY, "is_focus", "rank", "side")]
            df = df.unpivot(ids, [F.col(c).cast("double").alias(c) for c in df.columns if c not in ids], "metric", "value")
        if "side" in df.columns:
            df = df.withColumn("metric", F.concat_ws("_", "side", "metric"))
        missing = {c: F.lit(None).cast(t) for c, t in empty.items() if c not in df.columns}
        return df.withColumns({"section": F.lit(section), **missing}).select(*columns)

    tables = [long(section, df) for section, df in report.items()]
    return reduce(DataFrame.unionByName, tables)
