"""Game documents: validation, the current version of each game, and its store.

A game may be fetched many times: retries after failures, identical repeats,
live snapshots of a game in progress and later corrected bodies. The current
version of a game is its latest valid fetch by `fetched_at`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkframe import schemas
from rinkframe.functions.columns import game_block_of, game_type_of, one_json_object
from rinkframe.functions.joins import bounded_broadcast

VALID, INVALID, NOT_FOUND, FAILED = "valid", "invalid", "not_found", "failed"

# Game ids are season, type and a 5-digit number, so a season has at most
# 2 x 99,999 games. The per-game latest-fetch table (three narrow columns)
# is broadcast up to this many games and shuffled past it.
MAX_BROADCAST_GAMES = 4_000_000

def validate_game_feed(feed: DataFrame) -> DataFrame:
    """Add `verdict`, `has_plays` and `n_plays` to every feed row.

    'not_found' for status 404, 'failed' for any other non-200 status; a 200
    row is 'valid' when its body is one JSON object whose `id` is a number
    equal to `game_id`, else 'invalid'. Each row is parsed once, with a schema
    that only keeps `id` and the number of plays; only a body whose `plays` are
    not all objects is parsed again to count them.
    """
    checked = feed.withColumn("_doc", one_json_object("body", schemas.GAME_VALIDITY))
    is_valid = (F.col("status") == 200) & F.coalesce(F.col("_doc.id") == F.col("game_id").cast("double"), F.lit(False))
    other_plays = F.when(F.contains("body", F.lit('"plays"')), F.from_json("body", schemas.GAME_PLAYS)["plays"])
    n_plays = F.when(F.col("_doc.plays").isNotNull(), F.size("_doc.plays")).when(
        other_plays.isNotNull(), F.size(other_plays)
    )
    return (
        checked.withColumn(
            "verdict",
            F.when(F.col("status") == 404, F.lit(NOT_FOUND))
            .when(F.col("status") != 200, F.lit(FAILED))
            .when(is_valid, F.lit(VALID))
            .otherwise(F.lit(INVALID)),
        )
        .withColumn("n_plays", F.when(F.col("verdict") == VALID, n_plays).cast("int"))
        .withColumn("has_plays", F.when(F.col("verdict") == VALID, F.col("n_plays").isNotNull()))
        .select(*feed.columns, "verdict", "has_plays", "n_plays")
    )


def current_games(feed: DataFrame, validated: DataFrame | None = None) -> DataFrame:
    """One row per game: its latest valid fetch, with game type, plays and fetch count.

    The latest valid `fetched_at` per game comes from a hash aggregate, which
    combines map-side, so a game polled thousands of times is reduced before
    the shuffle. That narrow table (one row per game, bounded by the game id
    space) is checkpointed and, once its size is checked, broadcast: the raw
    feed is then filtered to each game's latest fetch where it is scanned, so
    superseded bodies are never shuffled and no body is parsed twice. Rows
    equal in (game_id, fetched_at) are copies; they collapse in a final
    deduplication that moves only the current bodies.
    """
    from rinkframe.session import checkpoint_dir

    validated = validated if validated is not None else validate_game_feed(feed)
    per_game = validated.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("fetch_count"),
        F.max(F.when(F.col("verdict") == VALID, F.col("fetched_at"))).alias("_latest"),
    )
    checkpoint_dir(feed.sparkSession)
    latest = bounded_broadcast(
        per_game.where(F.col("_latest").isNotNull())
        .select(F.col("game_id").alias("_game"), "_latest", "fetch_count")
        .checkpoint(eager=True),
        MAX_BROADCAST_GAMES,
    )
    candidates = feed.where(F.col("status") == 200).select(
        "game_id", "file_name", "season", "fetched_at", "body"
    )
    chosen = candidates.join(
        latest,
        (F.col("game_id") == F.col("_game")) & (F.col("fetched_at") == F.col("_latest")),
        "inner",
    ).drop("_game", "_latest")
    # Only the latest fetch time of each game survives the join, so deduplicating
    # on (game_id, fetched_at) is deduplicating on game_id; keyed this way it
    # reuses a shuffle join's partitioning, and after a broadcast join it moves
    # only the current bodies.
    deduped = chosen.dropDuplicates(["game_id", "fetched_at"])
    # State and play count come from the chosen body itself, parsed narrowly.
    light = F.from_json("body", schemas.GAME_STATE)
    return deduped.select(
        "game_id",
        "file_name",
        "season",
        game_type_of("game_id").alias("game_type"),
        "fetched_at",
        light["gameState"].alias("game_state"),
        F.coalesce(F.size(light["plays"]), F.lit(0)).cast("int").alias("n_plays"),
        "fetch_count",
        "body",
        game_block_of("game_id", schemas.GAME_BLOCK_SIZE).alias("game_block"),
    )


def parse_games(games: DataFrame) -> DataFrame:
    """Current games with the typed document in column `doc`."""
    return games.withColumn("doc", F.from_json("body", schemas.GAME_DOCUMENT))


def game_headers(games: DataFrame) -> DataFrame:
    """Typed header of each game: date, start time, state, teams and flags.

    `season` is the four digits after 'season_' in the landing file name.
    """
    doc = F.col("doc")
    season_from_name = F.regexp_extract("file_name", r"season_([0-9]{4})", 1).try_cast("int")
    return parse_games(games).select(
        "game_id",
        season_from_name.alias("season"),
        doc["gameDate"].try_cast("date").alias("game_date"),
        doc["startTimeUTC"].try_cast("timestamp").alias("start_time_utc"),
        doc["gameState"].alias("game_state"),
        doc["homeTeam"]["id"].alias("home_team_id"),
        doc["awayTeam"]["id"].alias("away_team_id"),
        doc["homeTeam"]["name"]["default"].alias("home_team"),
        doc["awayTeam"]["name"]["default"].alias("away_team"),
        doc["otInUse"].alias("ot_in_use"),
        doc["shootoutInUse"].alias("shootout_in_use"),
        F.coalesce(F.size(doc["plays"]), F.lit(0)).cast("int").alias("n_plays"),
    )


# ------------------------------------------------------------------ the store


def games_path(store: str) -> str:
    return f"{store}/games"


def quarantine_path(store: str) -> str:
    return f"{store}/games_quarantine"


def read_stored_games(spark: SparkSession, store: str, seasons: Iterable[int] | None = None) -> DataFrame:
    """The stored games table; a season filter prunes partitions at the scan."""
    df = spark.read.schema(schemas.GAMES).parquet(games_path(store))
    if seasons is not None:
        df = df.where(F.col("season").isin([int(s) for s in seasons]))
    return df


def _stored_or_empty(spark: SparkSession, store: str) -> DataFrame:
    from rinkframe.sources.storage import path_exists

    if path_exists(spark, games_path(store)):
        return read_stored_games(spark, store)
    return spark.createDataFrame([], schemas.GAMES)


VERDICT_COLUMNS = ["file_name", "game_id", "season", "fetched_at", "status", "verdict", "has_plays", "n_plays"]


def verdicts(feed: DataFrame) -> DataFrame:
    """The verdict of every feed row without its body, parsed once and checkpointed.

    Jobs that need verdicts several times (statistics, quarantine, current
    games) read this narrow table instead of parsing every body again.
    """
    from rinkframe.session import checkpoint_dir

    checkpoint_dir(feed.sparkSession)
    return validate_game_feed(feed).select(VERDICT_COLUMNS).checkpoint(eager=True)


QUARANTINE_COLUMNS = ["file_name", "game_id", "season", "fetched_at", "status", "verdict", "body"]


def rows_not_valid(feed: DataFrame, narrow: DataFrame) -> DataFrame:
    """Raw feed rows, bodies included, whose verdict is not 'valid', each once.

    Rows equal in file name and fetch time are copies, so the verdicts find
    their bodies by these in one pass over the feed.
    """
    keys = narrow.where(F.col("verdict") != VALID).select("file_name", "fetched_at", "verdict")
    keys = keys.dropDuplicates(["file_name", "fetched_at"])
    return feed.join(keys, ["file_name", "fetched_at"]).dropDuplicates(["file_name", "fetched_at"]).select(QUARANTINE_COLUMNS)


def quarantine(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Add rows to a quarantine table; rows of the same fetch that it has stay as they are."""
    from rinkframe.sources.storage import overwrite_partitions, path_exists

    again = path_exists(spark, path)
    if again:
        stored = spark.read.schema(rows.schema).parquet(path)
        seasons = [r["season"] for r in rows.select("season").distinct().collect()]
        rows = stored.where(F.col("season").isin(seasons)).unionByName(rows).dropDuplicates(["file_name", "fetched_at"])
    overwrite_partitions(rows, path, ["season"], cut_lineage=again)


def ingest_game_documents(spark: SparkSession, feed: DataFrame, store: str) -> DataFrame:
    """Land the current version of every fetched game in the games table.

    Every body is parsed once for its verdict (kept as a narrow checkpoint).
    Invalid bodies are added to the quarantine table. New candidates are merged
    with what is stored (latest valid fetch wins), and only the blocks of games
    they touch are read and rewritten, through dynamic partition overwrite.
    Rerunning on the same input rewrites identical partitions; a run stopped
    mid-write leaves the old partitions in place and the next run completes them.

    `fetch_count` counts the rows of the feed given, so it covers all fetches
    when the feed is passed whole, as the jobs do; it never falls below what is
    stored.
    """
    from rinkframe.sources.storage import overwrite_partitions

    narrow = verdicts(feed)
    invalid = rows_not_valid(feed, narrow.where(F.col("verdict").isin(VALID, INVALID)))
    quarantine(spark, invalid, quarantine_path(store))

    fresh = current_games(feed, narrow)
    merged = merge_latest(_stored_or_empty(spark, store), fresh)
    overwrite_partitions(merged, games_path(store), schemas.GAME_PARTITIONS, cut_lineage=True)
    return read_stored_games(spark, store)


def in_touched_blocks(stored: DataFrame, games: DataFrame) -> DataFrame:
    """Stored rows of the blocks that hold `games`, as a partition filter.

    A block is a thousand game ids, and the id space has some thousand blocks,
    so their numbers fit in the filter.
    """
    blocks = [r["game_block"] for r in games.select("game_block").distinct().collect()]
    touched = F.col("game_block").isin([block for block in blocks if block is not None])
    return stored.where(touched | F.col("game_block").isNull() if None in blocks else touched)


def merge_latest(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """The touched blocks of a game table, keeping per game the version with the latest fetch."""
    cols = [f.name for f in schemas.GAMES.fields]
    both = in_touched_blocks(stored, fresh).select(cols).unionByName(fresh.select(cols))
    newest = both.groupBy("game_id").agg(F.max("fetched_at").alias("_latest"), F.max("fetch_count").alias("_fetches"))
    return (
        both.join(newest, (both["game_id"] == newest["game_id"]) & (both["fetched_at"] == newest["_latest"]))
        .select(both["*"], "_fetches")
        .dropDuplicates(["game_id"])
        .withColumn("fetch_count", F.col("_fetches"))
        .select(cols)
    )
