"""Corrections: what later fetches changed in the plays of games that were already final."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkframe import schemas
from rinkframe.functions.columns import game_type_of
from rinkframe.functions.joins import bounded_broadcast
from rinkframe.operators.plays import explode_plays
from rinkframe.session import checkpoint_dir
from rinkframe.sources.games import MAX_BROADCAST_GAMES, VALID

COMPARED = (
    "event_type", "goalie_id", "owner_team_id", "period", "shooter_id", "shot_type", "situation_code", "sort_order",
    "time_in_period", "x", "y",
)
SHOWN = ("event_type", "shot_type", "shooter_id", "x", "y")


def final_versions(validated: DataFrame) -> DataFrame:
    """Fetches of final games that have several, each with the next one of its game."""
    order = Window.partitionBy("game_id").orderBy("fetched_at")
    state = F.from_json("body", schemas.GAME_STATE)["gameState"]
    return (
        validated.where((F.col("verdict") == VALID) & (state == "OFF"))
        .groupBy("game_id", "fetched_at").agg(F.max("season").alias("season"))
        .select(
            "game_id", "fetched_at", F.lag("fetched_at").over(order).isNotNull().alias("corrects"),
            F.lead(F.struct("fetched_at", "season")).over(order).alias("next"),
        )
        .where("corrects or next is not null")
    )


def game_correction_log(validated: DataFrame) -> DataFrame:
    """One row per play that a fetch of a final game changed, added or removed.

    Each play is sent to its own version as new and to the next version as old,
    so one grouping by version and event compares all neighbours. Games fetched
    once as final are left out before their plays are read.
    """
    checkpoint_dir(validated.sparkSession)
    versions = bounded_broadcast(final_versions(validated).checkpoint(eager=True), MAX_BROADCAST_GAMES)
    bodies = validated.where("status = 200").withColumn("game_type", game_type_of("game_id")).join(versions, ["game_id", "fetched_at"])
    plays = explode_plays(bodies, ["fetched_at", "corrects", "next"]).where("event_id is not null")
    play = F.struct("play_idx", *COMPARED)
    nothing = F.lit(None).cast(plays.select(play.alias("play")).schema["play"].dataType)
    roles = F.array(
        F.struct(F.when(F.col("corrects"), F.struct("fetched_at", "season")).alias("version"), play.alias("new"), nothing.alias("old")),
        F.struct(F.col("next").alias("version"), nothing.alias("new"), play.alias("old")),
    )
    # An event that repeats within a version counts as its first play.
    pairs = (
        plays.select("game_id", "event_id", F.explode(F.filter(roles, lambda role: role["version"].isNotNull())).alias("role"))
        .groupBy("game_id", "role.version", "event_id").agg(F.min("role.new").alias("new"), F.min("role.old").alias("old"))
    )
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}")), F.lit(name)) for name in COMPARED
    ]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size("differing") > 0, "changed")
    return (
        pairs.withColumn("differing", differing).withColumn("change", change).where("change is not null")
        .select(
            "game_id", "version.season", "version.fetched_at", "event_id", "change",
            F.when(F.col("change") == "changed", F.col("differing")).alias("fields"),
            *[F.col(f"{side}.{name}").alias(f"{side}_{name}") for name in SHOWN for side in ("old", "new")],
        )
    )
