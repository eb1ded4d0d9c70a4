"""The manifest of candidate games and the games still missing from the store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GAME_TYPES = ("02", "03")
FIRST_SEASON, LAST_SEASON = 2016, 2023
MAX_GAME = 1299
# Game ids are the season (4 digits), the game type (2) and the game number (5).
NUMBER_DIGITS = 5


def game_manifest(
    spark: SparkSession,
    seasons: Sequence[int] = tuple(range(FIRST_SEASON, LAST_SEASON + 1)),
    game_types: Sequence[str] = GAME_TYPES,
    max_game: int = MAX_GAME,
) -> DataFrame:
    """Every candidate game: seasons x game types x numbers 1..max_game.

    Built from one `range` with index arithmetic, so it is generated in
    parallel without a cross join.
    """
    seasons = [int(s) for s in seasons]
    types = [int(t) for t in game_types]
    per_season = len(types) * max_game
    idx = F.col("id")
    season = F.element_at(F.array(*[F.lit(s) for s in seasons]), (idx / per_season).cast("int") + 1)
    gtype = F.element_at(
        F.array(*[F.lit(t) for t in types]), ((idx % per_season) / max_game).cast("int") + 1
    )
    number = (idx % max_game + 1).cast("int")
    game_id = season.cast("bigint") * 10 ** (NUMBER_DIGITS + 2) + gtype.cast("bigint") * 10 ** NUMBER_DIGITS + number
    return spark.range(len(seasons) * per_season).select(
        game_id.alias("game_id"),
        season.cast("int").alias("season"),
        F.lpad(gtype.cast("string"), 2, "0").alias("game_type"),
        number.alias("game_number"),
        F.format_string("season_%d_%d.json", season, game_id).alias("file_name"),
    )


def missing_games(manifest: DataFrame, stored: DataFrame) -> DataFrame:
    """Manifest games with no stored (valid) version; they are fetched next."""
    return manifest.join(stored.select("game_id"), "game_id", "left_anti")
