"""Game-level jobs: summaries, counts, score audits and the event browser.

Per-game figures over the plays array use higher-order functions on the
array itself, so they need no explode, shuffle or join back to the game.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkframe.operators.plays import index_events
from rinkframe.sources.games import parse_games

SHOOTOUT_PERIOD = 5


def game_summary(games: DataFrame) -> DataFrame:
    """One row per current game: date, teams, score, shots and the stated flags.

    Overtime and shootout flags are passed through as the document states
    them. Shootout goals and attempts appear only when the shootout flag is set.
    """
    doc = F.col("doc")
    home, away = doc["homeTeam"], doc["awayTeam"]
    shootout = F.coalesce(doc["shootoutInUse"], F.lit(False))
    return parse_games(games).select(
        "game_id",
        "season",
        doc["gameDate"].try_cast("date").alias("game_date"),
        doc["startTimeUTC"].try_cast("timestamp").alias("start_time_utc"),
        home["abbrev"].alias("home_abbrev"),
        away["abbrev"].alias("away_abbrev"),
        home["score"].alias("home_score"),
        away["score"].alias("away_score"),
        home["sog"].alias("home_sog"),
        away["sog"].alias("away_sog"),
        doc["otInUse"].alias("ot_in_use"),
        doc["shootoutInUse"].alias("shootout_in_use"),
        F.when(shootout, home["shootoutGoals"]).alias("home_shootout_goals"),
        F.when(shootout, home["shootoutAttempts"]).alias("home_shootout_attempts"),
        F.when(shootout, away["shootoutGoals"]).alias("away_shootout_goals"),
        F.when(shootout, away["shootoutAttempts"]).alias("away_shootout_attempts"),
    )


def game_counts(games: DataFrame) -> DataFrame:
    """Games, games without plays and plays per (season, game type)."""
    return games.groupBy("season", "game_type").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("n_plays") == 0).alias("games_without_plays"),
        F.sum(F.col("n_plays").cast("bigint")).alias("plays"),
    )


def _count_plays(plays, predicate) -> F.Column:
    return F.size(F.filter(plays, predicate)).cast("bigint")


def game_score_audit(games: DataFrame, final_state: str = "OFF") -> DataFrame:
    """Compare final games' stated scores and shots with the plays they contain.

    Goals and shots on goal are counted per side outside the shootout period.
    When the two sides' shootout goals differ, the side with more gets one goal.
    """
    doc = F.col("doc")
    plays = doc["plays"]
    home_id, away_id = doc["homeTeam"]["id"], doc["awayTeam"]["id"]

    def outside_shootout(p):
        return F.coalesce(p["periodDescriptor"]["number"] != SHOOTOUT_PERIOD, F.lit(True))

    def owned_by(p, team_id):
        return F.coalesce(p["details"]["eventOwnerTeamId"] == team_id, F.lit(False))

    def is_goal(p):
        return F.coalesce(p["typeDescKey"] == "goal", F.lit(False))

    def is_shot(p):
        return F.coalesce(p["typeDescKey"].isin("goal", "shot-on-goal"), F.lit(False))

    def shootout_goals(team_id):
        return _count_plays(
            plays,
            lambda p: is_goal(p)
            & owned_by(p, team_id)
            & F.coalesce(p["periodDescriptor"]["number"] == SHOOTOUT_PERIOD, F.lit(False)),
        )

    parsed = parse_games(games).where(
        (F.col("game_state") == final_state) & doc["plays"].isNotNull()
    )
    counted = parsed.select(
        "game_id",
        "season",
        doc["homeTeam"]["score"].alias("doc_home_score"),
        doc["awayTeam"]["score"].alias("doc_away_score"),
        _count_plays(plays, lambda p: is_goal(p) & owned_by(p, home_id) & outside_shootout(p)).alias("_hg"),
        _count_plays(plays, lambda p: is_goal(p) & owned_by(p, away_id) & outside_shootout(p)).alias("_ag"),
        shootout_goals(home_id).alias("_hso"),
        shootout_goals(away_id).alias("_aso"),
        doc["homeTeam"]["sog"].alias("doc_home_sog"),
        doc["awayTeam"]["sog"].alias("doc_away_sog"),
        _count_plays(plays, lambda p: is_shot(p) & owned_by(p, home_id) & outside_shootout(p)).alias("play_home_sog"),
        _count_plays(plays, lambda p: is_shot(p) & owned_by(p, away_id) & outside_shootout(p)).alias("play_away_sog"),
    )
    result = counted.select(
        "game_id",
        "season",
        "doc_home_score",
        "doc_away_score",
        (F.col("_hg") + F.when(F.col("_hso") > F.col("_aso"), 1).otherwise(0)).alias("play_home_goals"),
        (F.col("_ag") + F.when(F.col("_aso") > F.col("_hso"), 1).otherwise(0)).alias("play_away_goals"),
        "doc_home_sog",
        "doc_away_sog",
        "play_home_sog",
        "play_away_sog",
    )
    consistent = F.coalesce(
        (F.col("doc_home_score") == F.col("play_home_goals"))
        & (F.col("doc_away_score") == F.col("play_away_goals"))
        & (F.col("doc_home_sog") == F.col("play_home_sog"))
        & (F.col("doc_away_sog") == F.col("play_away_sog")),
        F.lit(False),
    )
    return result.withColumn("consistent", consistent)


def browse_event(
    games: DataFrame,
    plays: DataFrame,
    season: int = 2016,
    game_type: str = "02",
    game_idx: int = 0,
    play_idx: int = 0,
) -> DataFrame:
    """One play by (season, game type, game position, play position), with its game header.

    The season and type filters are applied before games are numbered, so only
    that slice is numbered. No row when out of range.
    """
    slice_games = games.where((F.col("season") == season) & (F.col("game_type") == game_type))
    slice_plays = plays.where(
        (F.col("season") == season) & (F.col("game_type") == game_type) & (F.col("play_idx") == play_idx)
    )
    located = index_events(slice_games, slice_plays).where(F.col("game_idx") == game_idx)
    header = game_summary(slice_games).select(
        "game_id", "game_date", "home_abbrev", "away_abbrev", "home_score", "away_score"
    )
    return located.join(header, "game_id").select(
        "season", "game_type", "game_idx", "play_idx", "game_id", "n_plays", "event_id",
        "event_type", "period", "time_in_period", "owner_team_id", "x", "y", "game_date",
        "home_abbrev", "away_abbrev", "home_score", "away_score",
    )
