"""The shot table: one typed row per shot on goal or goal, with its context."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkframe import schemas
from rinkframe.functions.columns import (
    NET_X,
    distance_to_nearer_net,
    empty_net_flag,
    game_block_of,
    game_type_of,
    strength_label,
)
from rinkframe.operators.plays import filter_shots
from rinkframe.functions.joins import bounded_broadcast
from rinkframe.sources.games import in_touched_blocks
from rinkframe.sources.players import MAX_BROADCAST_PLAYERS


def with_team(shots: DataFrame) -> DataFrame:
    """`is_home` and the shooting `team`; an owner that is not home counts as away."""
    is_home = F.coalesce(F.col("owner_team_id") == F.col("home_team_id"), F.lit(False))
    return shots.withColumn("is_home", is_home).withColumn(
        "team", F.when(F.col("is_home"), F.col("home_team")).otherwise(F.col("away_team"))
    )


def with_strength(shots: DataFrame) -> DataFrame:
    """Manpower situation of every shot from its situation code."""
    return shots.withColumn(
        "strength",
        strength_label("situation_code", "owner_team_id", "home_team_id", "away_team_id"),
    )


def with_player_names(shots: DataFrame, players: DataFrame) -> DataFrame:
    """Shooter and goalie first names through the player dimension.

    The dimension has one row per player, so a join never multiplies shots.
    It is broadcast only after its size is checked; past the bound both joins
    shuffle instead, and adaptive execution splits skewed key partitions
    (such as the many shots with no goalie id).
    """
    names = bounded_broadcast(players.select("player_id", "first_name"), MAX_BROADCAST_PLAYERS)
    shooters = names.select(F.col("player_id").alias("_sid"), F.col("first_name").alias("shooter_name"))
    goalies = names.select(F.col("player_id").alias("_gid"), F.col("first_name").alias("goalie_name"))
    return (
        shots.join(shooters, shots["shooter_id"] == shooters["_sid"], "left")
        .drop("_sid")
        .join(goalies, F.col("goalie_id") == goalies["_gid"], "left")
        .drop("_gid")
    )


def with_empty_net(shots: DataFrame, goalie_from: str = "name") -> DataFrame:
    """Empty net: goalie unknown, or the defending goalie digit of the code is '0'.

    By default a goalie is unknown when the goalie's name did not resolve, so a failed
    name lookup counts as an empty net; `goalie_from="id"` tests the goalie id
    instead.
    """
    if goalie_from not in ("name", "id"):
        raise ValueError("goalie_from must be 'name' or 'id'")
    goalie = "goalie_name" if goalie_from == "name" else "goalie_id"
    return shots.withColumn("empty_net", empty_net_flag(goalie, "situation_code", "is_home"))


def build_shot_table(plays: DataFrame, players: DataFrame) -> DataFrame:
    """Plays to the typed shot table of every current game.

    A chain of column additions over the exploded plays; the only exchange is
    the player-name join, broadcast when the dimension is small.
    """
    shots = filter_shots(plays).transform(with_team).transform(with_strength)
    named = with_player_names(shots, players).transform(with_empty_net)
    return named.select(*schemas.SHOT_COLUMNS)


def with_distance(shots: DataFrame) -> DataFrame:
    """Distance in feet to the nearer net; NULL when a coordinate is missing."""
    return shots.withColumn("distance", distance_to_nearer_net("x", "y"))


def located_shots(shots: DataFrame) -> DataFrame:
    """Shots with both coordinates."""
    return shots.where(F.col("x").isNotNull() & F.col("y").isNotNull())


def orient_shots(shots: DataFrame) -> DataFrame:
    """Located shots turned so that the net they attack is at (89, 0), with distance and angle to it.

    `home_side` is the side the home team defends; without it the four measures
    are NULL. The angle is 0 straight in front of the net, 90 on the goal line
    and larger behind it, and NULL for a shot from the net itself.
    """
    home_net = F.when(F.col("home_side") == "right", 1).when(F.col("home_side") == "left", -1)
    attacked = F.when(F.col("is_home"), -home_net).otherwise(home_net)
    turned = lambda c: F.when(attacked == 1, F.col(c)).when(attacked == -1, F.lit(0.0) - F.col(c))
    depth, side = F.lit(NET_X) - F.col("attack_x"), F.abs("attack_y")
    return (
        located_shots(shots).withColumn("attack_x", turned("x")).withColumn("attack_y", turned("y"))
        .withColumn("distance", F.sqrt(depth * depth + side * side))
        .withColumn("angle", F.when(F.col("distance") > 0, F.degrees(F.atan2(side, depth))))
        .select("game_id", "play_idx", "season", "team", "event_type", "attack_x", "attack_y", "distance", "angle")
    )


def filter_game_type(shots: DataFrame, game_type: str = "02") -> DataFrame:
    """Shots of one game type by digits 5 and 6 of the game id ('02' regular, '03' playoffs)."""
    return shots.where(game_type_of("game_id") == game_type)


def select_season_team(shots: DataFrame, season: int | None = None, team: str | None = None) -> DataFrame:
    """Shots of one season, one team (exact name), both, or neither when both are None."""
    cond = F.lit(True)
    if season is not None:
        cond = cond & (F.col("season") == season)
    if team is not None:
        cond = cond & (F.col("team") == team)
    return shots.where(cond)


def first_shots(shots: DataFrame, n: int = 10) -> DataFrame:
    """The first n shots of each season, ordered by game id then play position.

    A rank filter over a per-season window: Spark plans it with a group limit
    on the map side, so each task ships at most n rows per season to the
    shuffle instead of the whole season.
    """
    order = Window.partitionBy("season").orderBy("game_id", "play_idx")
    return (
        shots.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select(
            "season", F.col("rank").cast("int").alias("rank"), "game_id", "play_idx", "event_id",
            "team", "event_type", "x", "y", "shooter_name",
        )
    )


# ------------------------------------------------------------------ the store


def shots_path(store: str) -> str:
    """The feed's part of the shot table; archived shots lie beside it as another source."""
    return f"{store}/shots/source=feed"


def read_shots(spark, store: str, seasons: Iterable[int] | None = None) -> DataFrame:
    """The stored shot table; a season filter prunes partitions at the scan."""
    df = spark.read.schema(schemas.SHOTS).parquet(shots_path(store)).where(F.col("game_id").isNotNull())
    if seasons is not None:
        df = df.where(F.col("season").isin([int(s) for s in seasons]))
    return df.select(*schemas.SHOT_COLUMNS)


def write_shots(spark, shots: DataFrame, given_games: DataFrame, store: str) -> None:
    """Replace the stored shots of every given game and keep all others.

    `given_games` lists the games of this run, shotless ones included, so a
    game whose new body has fewer shots loses the old ones. Only the
    (season, game type, block of game ids) partitions those games live in are
    rewritten, so an incremental run touches few files.

    Dynamic partition overwrite only replaces partitions that receive rows. A
    stored partition whose games have all lost their shots therefore gets one
    marker row (NULL game_id, skipped by `read_shots`).
    """
    from rinkframe.session import checkpoint_dir
    from rinkframe.sources.storage import overwrite_partitions, path_exists

    block = game_block_of("game_id", schemas.GAME_BLOCK_SIZE).alias("game_block")
    content = shots.select(*schemas.SHOT_COLUMNS, block)
    if path_exists(spark, shots_path(store)):
        keys = given_games.select("game_id", "season", "game_type", block)
        touched = keys.select(*schemas.SHOT_PARTITIONS).distinct()
        stored = spark.read.schema(schemas.SHOTS).parquet(shots_path(store))
        stored = in_touched_blocks(stored, keys).select(*schemas.SHOT_COLUMNS, "game_block")
        kept = stored.where(F.col("game_id").isNotNull()).join(keys.select("game_id"), "game_id", "left_anti")
        checkpoint_dir(spark)
        content = kept.unionByName(content).checkpoint(eager=True)
        emptied = (
            stored.select(*schemas.SHOT_PARTITIONS).distinct().join(touched, schemas.SHOT_PARTITIONS, "left_semi")
            .join(content.select(*schemas.SHOT_PARTITIONS).distinct(), schemas.SHOT_PARTITIONS, "left_anti")
        )
        marks = spark.createDataFrame(emptied.collect(), emptied.schema)
        content = content.unionByName(marks, allowMissingColumns=True)
    overwrite_partitions(content, shots_path(store), schemas.SHOT_PARTITIONS)
