"""Every version of the players' profiles, and the shots taken while it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkframe import schemas
from rinkframe.functions.joins import bounded_broadcast
from rinkframe.sources.players import MAX_BROADCAST_PLAYERS, profile_columns, valid_profile


def profile_versions(player_feed: DataFrame) -> DataFrame:
    """One row per version: the longest runs of a player's valid fetches that agree in all fields.

    `valid_to` is the start of the next version, NULL for the last one. Repeated
    and unchanged fetches add nothing; a return to earlier values is a new version.
    """
    number = F.from_json("body", schemas.PLAYER_PROFILE)["sweaterNumber"].alias("sweater_number")
    fetches = player_feed.where(valid_profile()).select(
        "player_id", F.col("fetched_at").alias("valid_from"), F.struct(*profile_columns(), number).alias("profile")
    )
    order = Window.partitionBy("player_id").orderBy("valid_from")
    return (
        fetches.withColumn("before", F.lag("profile").over(order))
        .where(~F.col("profile").eqNullSafe(F.col("before")))
        .select(
            "player_id", "valid_from", F.lead("valid_from").over(order).alias("valid_to"), "profile.*",
            F.col("before").isNull().alias("is_first"),
        )
    )


def player_profile_history(player_feed: DataFrame, shots: DataFrame, games: DataFrame) -> DataFrame:
    """Profile versions with the number of the player's shots in games that began while they held.

    `games` gives `start_time_utc`. A player's first version also holds before
    it was fetched. Shots are counted per player and game before they meet the
    versions, and games without a start time count nowhere.
    """
    versions = profile_versions(player_feed)
    taken = shots.where("shooter_id is not null").groupBy(F.col("shooter_id").alias("player_id"), "game_id").agg(F.count("*").alias("taken"))
    began = games.where("start_time_utc is not null").select("game_id", "start_time_utc")
    held = (F.col("is_first") | (F.col("start_time_utc") >= F.col("valid_from"))) & (
        F.col("valid_to").isNull() | (F.col("start_time_utc") < F.col("valid_to"))
    )
    spans = bounded_broadcast(versions.select("player_id", "valid_from", "valid_to", "is_first"), MAX_BROADCAST_PLAYERS)
    counts = taken.join(began, "game_id").join(spans, "player_id").where(held).groupBy("player_id", "valid_from").agg(F.sum("taken").alias("shots"))
    return versions.join(counts, ["player_id", "valid_from"], "left").select(
        "player_id", "valid_from", "valid_to", "first_name", "last_name", "position", "team_id", "sweater_number",
        F.coalesce("shots", F.lit(0)).cast("bigint").alias("shots"),
    )
