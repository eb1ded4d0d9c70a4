"""Readers for the raw feed tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rinkframe import schemas


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def spread_for_parsing(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-spread rows over the cluster when the scan yields fewer splits than cores.

    Parsing JSON bodies dominates the feed jobs. A feed landed as a few large
    files scans in a few tasks; spreading it by (key, fetch time) first lets
    every core parse. A feed already split finer than the cluster's
    parallelism is left as it is, so large inputs pay no extra shuffle. The
    fetch time is part of the hash, so a game polled many times spreads too.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys)


def read_game_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per fetch of one game document, spread for parsing."""
    feed = spark.read.schema(schemas.GAME_FEED).parquet(table_path(source_dir, "game_feed"))
    return spread_for_parsing(feed, ["game_id", "fetched_at"])


def read_player_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per fetch of one player profile."""
    return spark.read.schema(schemas.PLAYER_FEED).parquet(table_path(source_dir, "player_feed"))


def read_legacy_shot_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per line of an archived per-game shot CSV file."""
    return spark.read.schema(schemas.LEGACY_SHOT_LINES).parquet(
        table_path(source_dir, "legacy_shot_lines")
    )
