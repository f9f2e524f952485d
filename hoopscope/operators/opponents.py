"""What each team allowed: opponent box scores from play-by-play codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopscope.functions.actions import action_code
from hoopscope.operators.counting import box_counters, pir_expr
from hoopscope.schemas import COUNTERS, OPP_COUNTERS


def game_participants(plays: DataFrame, team_box: DataFrame) -> DataFrame:
    """The listed teams of every game: local as 'home', visitor as 'away'.

    Candidates come from the page's team names and are kept only when the
    (tournament, team) pair is in the team list, so a page that showed the
    placeholders 'home' / 'visitor' yields nothing.  A team has one row per
    game: where captures swap the sides, it counts as 'home'.
    """
    pairs = plays.select("tournament_id", "game_id", "local", "visitor").distinct()
    candidates = pairs.select(
        "tournament_id", "game_id",
        F.explode(F.array(
            F.struct(F.col("local").alias("team_name"), F.lit("home").alias("role")),
            F.struct(F.col("visitor").alias("team_name"), F.lit("away").alias("role")),
        )).alias("c"),
    ).select("tournament_id", "game_id", "c.team_name", "c.role").groupBy(
        "tournament_id", "game_id", "team_name").agg(F.max("role").alias("role"))
    teams = team_box.select("tournament_id", "team_name").distinct()
    return candidates.join(teams, ["tournament_id", "team_name"], "left_semi").select(
        "tournament_id", "game_id", "team_name", "role")


def with_participants(plays: DataFrame, participants: DataFrame) -> DataFrame:
    """Adds ``participants``, the team names of each play's game, to every play of a game that has any.

    Plays lie dealt by game.  The participants are gathered by game and joined
    by it alone, so no play moves.
    """
    teams = participants.groupBy("game_id").agg(F.collect_list(F.struct("tournament_id", "team_name")).alias("_teams"))
    own = F.filter("_teams", lambda t: t["tournament_id"] == F.col("tournament_id"))
    return plays.join(teams, "game_id").select(*plays.columns, own["team_name"].alias("participants"))


def _against(plays: DataFrame, participants: DataFrame) -> DataFrame:
    """Join plays of a game to each participant the play was made against.

    A play counts against a team unless its side names that team; a NULL
    side, or one naming neither team, counts against both.
    """
    facing = F.filter("participants", lambda team: ~F.col("side").eqNullSafe(team))
    return with_participants(plays, participants).select(*plays.columns, F.explode(facing).alias("team_name"))


def plays_against(clean: DataFrame, participants: DataFrame) -> DataFrame:
    """Each participant paired with the kept plays its opponents made in that game."""
    return _against(clean.select("tournament_id", "game_id", "seq", "side", "action_code"),
                    participants).select("tournament_id", "team_name", "game_id", "seq", "action_code")


def opponent_totals(counts: DataFrame, team_box: DataFrame) -> DataFrame:
    """Turn (tournament, team, action_code, n) counts into the 18 opponent counters.

    Every team of ``team_box`` gets a row, with zeros when it faced no play.
    ``opp_pir`` follows the scraped formula without shots blocked (see
    ``performance_index``).
    """
    per_team = (box_counters(counts, ["tournament_id", "team_name"]).drop("pir")
                .withColumnsRenamed({c: f"opp_{c}" for c in COUNTERS}))
    teams = team_box.select("tournament_id", "team_name").dropDuplicates()
    filled = teams.join(per_team, ["tournament_id", "team_name"], "left").na.fill(0)
    filled = filled.withColumn("opp_pir", pir_expr("opp_").cast("bigint"))
    return filled.select("tournament_id", "team_name", *OPP_COUNTERS)


def opponent_box_score(kept_plays: DataFrame, participants: DataFrame,
                       team_box: DataFrame) -> DataFrame:
    """Opponent box score of every listed team from kept, coded plays.

    Plays are first counted per (game, side, code) inside their game
    partition, so the join with the participants and the shuffle by team
    move a few dozen rows per game instead of every play.
    """
    counts = (kept_plays.groupBy("tournament_id", "game_id", "side", "action_code")
              .agg(F.count(F.lit(1)).alias("n")))
    return opponent_box_from_counts(counts, participants, team_box)


def opponent_box_from_counts(counts: DataFrame, participants: DataFrame,
                             team_box: DataFrame) -> DataFrame:
    """Opponent box score from per-game counts (tournament_id, game_id, side, action_code, n)."""
    against = _against(counts, participants)
    per_team = against.groupBy("tournament_id", "team_name", "action_code").agg(
        F.sum("n").alias("n"))
    return opponent_totals(per_team, team_box)


def performance_index(opponent_box: DataFrame) -> DataFrame:
    """PIR of the opponent totals as scraped (no BLKA) and in the standard form."""
    return opponent_box.select(
        "tournament_id", "team_name",
        pir_expr("opp_").cast("bigint").alias("pir"),
        pir_expr("opp_", blka=True).cast("bigint").alias("pir_standard"),
    )


def _newest(per_capture: DataFrame) -> DataFrame:
    """Rows of the newest capture of every page, without ``fetched_at``."""
    page = Window.partitionBy("game_id", "button_idx")
    return (per_capture.withColumn("_latest", F.max("fetched_at").over(page))
            .where(F.col("fetched_at") == F.col("_latest"))
            .drop("_latest", "fetched_at"))


def latest_page_counts(raw_plays: DataFrame, *by: str) -> DataFrame:
    """Plays per latest page capture, side and action code (and ``by``), straight from raw rows.

    Rows are grouped by page capture (game_id, button_idx, fetched_at),
    team names, side and action code, collecting the set of ``row_idx``:
    copies of a row share it, so the set size counts each row once, and the
    sets are built on the map side, so the raw rows never shuffle.  Only the
    newest capture of each page is kept.  Result: (tournament_id, game_id,
    button_idx, local, visitor, side, action_code, *by, n), a few dozen rows
    per game page.
    """
    per_capture = (
        raw_plays.select("tournament_id", "game_id", "button_idx", "fetched_at", "local", "visitor",
                         "side", action_code(F.col("action")).alias("action_code"), *by, "row_idx")
        .groupBy("tournament_id", "game_id", "button_idx", "fetched_at", "local", "visitor", "side",
                 "action_code", *by)
        .agg(F.size(F.collect_set("row_idx")).cast("bigint").alias("n"))
    )
    return _newest(per_capture)


def latest_page_teams(raw_plays: DataFrame) -> DataFrame:
    """Team names on the latest capture of every page, straight from raw rows.

    One row per page (more where a capture shows several pairs of names) is
    all that ``game_participants`` needs, and all that moves between tasks.
    """
    return _newest(raw_plays.select("tournament_id", "game_id", "button_idx", "fetched_at", "local", "visitor").distinct())


def opponent_box_from_page_counts(counts: DataFrame, team_box: DataFrame) -> DataFrame:
    """Opponent box score of every listed team from ``latest_page_counts``.

    Each game becomes one row holding its candidate teams (every team name
    its pages show) and its counts; a listed candidate is credited with
    every count whose side is not itself (a missing side, or one naming
    neither team, counts against both).  A game's row holds a few dozen
    counts, so nothing grows with the league but the number of games.
    """
    games = counts.groupBy("tournament_id", "game_id").agg(
        F.array_distinct(F.concat(F.collect_set("local"), F.collect_set("visitor"))).alias("teams"),
        F.collect_list(F.struct("side", "action_code", "n")).alias("counts"),
    )
    listed = team_box.select("tournament_id", "team_name").distinct()
    facing = (games.select("tournament_id", F.explode("teams").alias("team_name"), "counts")
              .join(listed, ["tournament_id", "team_name"], "left_semi"))
    per_team = (
        facing.select("tournament_id", "team_name", F.inline("counts"))
        .where(~F.col("side").eqNullSafe(F.col("team_name")))
        .groupBy("tournament_id", "team_name", "action_code").agg(F.sum("n").alias("n"))
    )
    return opponent_totals(per_team, team_box)
