"""The player dimension, built from fetched player profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkframe import schemas
from rinkframe.functions.columns import one_json_object

# A player dimension larger than this is joined with a shuffle, not broadcast.
MAX_BROADCAST_PLAYERS = 2_000_000


def valid_profile(status: str = "status", body: str = "body"):
    """A profile fetch is valid when status is 200 and the body is one JSON object."""
    return (F.col(status) == 200) & one_json_object(body, schemas.ANY_OBJECT).isNotNull()


def profile_columns(body: str = "body") -> list:
    profile = F.from_json(body, schemas.PLAYER_PROFILE)
    return [
        profile["firstName"]["default"].alias("first_name"),
        profile["lastName"]["default"].alias("last_name"),
        profile["position"].alias("position"),
        profile["currentTeamId"].alias("team_id"),
    ]


def latest_valid_fetches(player_feed: DataFrame) -> DataFrame:
    """Per player, the valid fetch with the greatest `fetched_at` (copies collapse).

    A map-side-combined max picks the timestamp; the body is joined back on
    (player_id, fetched_at), where rows with equal keys are copies.
    """
    valid = player_feed.where(valid_profile())
    latest = valid.groupBy("player_id").agg(F.max("fetched_at").alias("_latest"))
    return (
        valid.join(
            latest,
            (valid["player_id"] == latest["player_id"]) & (valid["fetched_at"] == latest["_latest"]),
        )
        .select(valid["*"])
        .dropDuplicates(["player_id"])
    )


def build_player_dimension(player_feed: DataFrame) -> DataFrame:
    """One row per player with a valid fetch: names, position and team as fetched.

    Names are kept exactly as fetched: no trimming, case change or Unicode
    normalization. Players with only 404, 503 or invalid fetches are absent.
    """
    return latest_valid_fetches(player_feed).select(
        "player_id", *profile_columns(), "fetched_at"
    )


def players_path(store: str) -> str:
    return f"{store}/players"


def write_player_dimension(spark: SparkSession, player_feed: DataFrame, store: str) -> DataFrame:
    """Write the players table and return it as stored."""
    from rinkframe.sources.storage import overwrite_table

    overwrite_table(build_player_dimension(player_feed), players_path(store))
    return read_players(spark, store)


def read_players(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(schemas.PLAYERS).parquet(players_path(store))
