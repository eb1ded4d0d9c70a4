"""Plays: one flat row per element of a game's `plays` array, and jobs over them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkframe.functions.joins import bounded_broadcast
from rinkframe.session import checkpoint_dir
from rinkframe.sources.games import MAX_BROADCAST_GAMES, parse_games

SHOT_EVENTS = ("goal", "shot-on-goal")

PLAY_COLUMNS = [
    "season", "game_type", "game_id", "play_idx", "home_team_id", "away_team_id",
    "home_team", "away_team", "event_id", "sort_order", "time_in_period", "period",
    "situation_code", "event_type", "owner_team_id", "x", "y", "shot_type",
    "shooter_id", "goalie_id",
]


def explode_plays(games: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per play of every game, with the game, both teams and the columns of `games` to `keep`.

    `play_idx` is the zero-based array position. Games with an empty or absent
    array add nothing. The explode runs inside the scan stage: no shuffle.
    """
    doc = F.col("doc")
    header = parse_games(games).select(
        "season",
        "game_type",
        "game_id",
        doc["homeTeam"]["id"].alias("home_team_id"),
        doc["awayTeam"]["id"].alias("away_team_id"),
        doc["homeTeam"]["name"]["default"].alias("home_team"),
        doc["awayTeam"]["name"]["default"].alias("away_team"),
        *keep,
        F.posexplode(doc["plays"]).alias("play_idx", "p"),
    )
    p = F.col("p")
    d = p["details"]
    return header.select(
        "season",
        "game_type",
        "game_id",
        F.col("play_idx").cast("int").alias("play_idx"),
        "home_team_id",
        "away_team_id",
        "home_team",
        "away_team",
        p["eventId"].alias("event_id"),
        p["sortOrder"].alias("sort_order"),
        p["timeInPeriod"].alias("time_in_period"),
        p["periodDescriptor"]["number"].alias("period"),
        p["situationCode"].alias("situation_code"),
        p["typeDescKey"].alias("event_type"),
        d["eventOwnerTeamId"].alias("owner_team_id"),
        d["xCoord"].alias("x"),
        d["yCoord"].alias("y"),
        d["shotType"].alias("shot_type"),
        F.coalesce(d["shootingPlayerId"], d["scoringPlayerId"]).alias("shooter_id"),
        d["goalieInNetId"].alias("goalie_id"),
        p["periodDescriptor"]["periodType"].alias("period_type"),
        p["homeTeamDefendingSide"].alias("home_side"),
        *keep,
    )


def filter_shots(plays: DataFrame) -> DataFrame:
    """Shots on goal and goals only; the type match is exact and case-sensitive."""
    return plays.where(F.col("event_type").isin(*SHOT_EVENTS))


def event_locations(plays: DataFrame) -> DataFrame:
    """Plays of any type that carry both coordinates, for drawing on a rink."""
    return plays.where(F.col("x").isNotNull() & F.col("y").isNotNull()).select(
        "game_id", "play_idx", "season", "period", "time_in_period", "event_type",
        "owner_team_id", "x", "y",
    )


def play_type_counts(plays: DataFrame) -> DataFrame:
    """Plays and games per (season, game type, event type); a NULL type is its own group."""
    return plays.groupBy("season", "game_type", "event_type").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct("game_id").alias("games"),
    )


def team_penalty_counts(plays: DataFrame, penalty_type: str = "penalty") -> DataFrame:
    """Running count of each team's penalties within a game, on every play.

    Order is array order. The window holds one game's plays of one team, a
    group whose size is bounded by the length of a game.
    """
    w = (
        Window.partitionBy("game_id", "owner_team_id")
        .orderBy("play_idx")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_penalty = F.when(F.col("event_type") == penalty_type, 1).otherwise(0)
    return plays.select(
        "game_id",
        "play_idx",
        "owner_team_id",
        "event_type",
        F.when(F.col("owner_team_id").isNotNull(), F.sum(is_penalty).over(w))
        .cast("bigint")
        .alias("penalties_so_far"),
    )


def game_positions(games: DataFrame, block_size: int = 1000) -> DataFrame:
    """Zero-based position of each game in ascending game id within (season, game type).

    A single window over a whole season would put every game of it in one
    task. Instead games are cut into blocks of consecutive ids: a small
    aggregate counts games per block, a window over those counts gives each
    block's offset, and the position is the offset plus the row number inside
    the block. No task ever holds more than one block of games.
    """
    keyed = games.select(
        "season", "game_type", "game_id", F.floor(F.col("game_id") / block_size).alias("_block")
    )
    blocks = keyed.groupBy("season", "game_type", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("season", "game_type").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = blocks.select(
        "season", "game_type", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    inside = Window.partitionBy("season", "game_type", "_block").orderBy("game_id")
    return (
        keyed.join(offsets, ["season", "game_type", "_block"])
        .select(
            "season",
            "game_type",
            "game_id",
            (F.col("_offset") + F.row_number().over(inside) - 1).cast("int").alias("game_idx"),
        )
    )


def index_events(games: DataFrame, plays: DataFrame) -> DataFrame:
    """Every play addressed by (season, game type, game position, play position).

    Game positions are one narrow row per game, bounded by the game id space;
    they are checkpointed and, once their size is checked, broadcast, so the
    plays are addressed where they are exploded without being shuffled.
    """
    checkpoint_dir(games.sparkSession)
    positions = (
        game_positions(games)
        .join(games.select("game_id", "n_plays"), "game_id")
        .drop("season", "game_type")
        .checkpoint(eager=True)
    )
    return plays.join(bounded_broadcast(positions, MAX_BROADCAST_GAMES), "game_id").select(
        "season", "game_type", "game_idx", "play_idx", "game_id", "n_plays", "event_id",
        "event_type", "period", "time_in_period", "owner_team_id", "x", "y",
    )
