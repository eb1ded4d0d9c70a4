"""The archive of per-game shot CSV files: migration in, export out.

The archive layout is one CSV file per game, named 'season_{season}_{game_id}.csv',
with a 14-column header. Archived lines arrive as rows (file, line number,
text); each line is one CSV record, parsed with Spark's CSV parser.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkframe import schemas
from rinkframe.functions.columns import format_coordinate, game_block_of, game_type_of, parse_coordinates, python_bool_text
from rinkframe.sources.games import in_touched_blocks

HEADER_LINE = ",".join(schemas.SHOT_CSV_HEADER)

ARCHIVE_COLUMNS = [
    "file_name", "line_no", "game_id", "sort_order", "time_in_period", "period", "event_id",
    "team", "event_type", "x", "y", "shooter_name", "goalie_name", "shot_type", "empty_net",
    "strength", "is_home",
]


def _text(c: F.Column) -> F.Column:
    """Empty fields become NULL."""
    return F.when(c != "", c)


def _flag(c: F.Column) -> F.Column:
    return F.when(c == "True", F.lit(True)).when(c == "False", F.lit(False))


def migrate_legacy_shot_csv(lines: DataFrame, integers_only: bool = False) -> DataFrame:
    """Archived shot CSV lines to typed shot rows.

    Repeated (file, line number) rows count once. Files whose first line is
    not the 14-name header (such as files of games without shots) give no
    rows. Coordinates are matched against a pattern, never evaluated.
    """
    unique = lines.dropDuplicates(["file_name", "line_no"])
    headed = unique.where((F.col("line_no") == 1) & (F.col("line") == HEADER_LINE)).select("file_name")
    records = unique.where(F.col("line_no") > 1).join(headed, "file_name", "left_semi")
    parsed = records.select(
        "file_name", "line_no", F.from_csv(F.col("line"), schemas.SHOT_CSV_LINE.simpleString(), {"escape": '"'}).alias("r")
    )
    r = [_text(F.col(f"r.c{i}")) for i in range(len(schemas.SHOT_CSV_HEADER))]
    x, y = parse_coordinates(F.col("r.c7"), integers_only=integers_only)
    return parsed.select(
        "file_name",
        "line_no",
        r[0].try_cast("bigint").alias("game_id"),
        r[1].try_cast("int").alias("sort_order"),
        r[2].alias("time_in_period"),
        r[3].try_cast("int").alias("period"),
        r[4].try_cast("bigint").alias("event_id"),
        r[5].alias("team"),
        r[6].alias("event_type"),
        x.alias("x"),
        y.alias("y"),
        r[8].alias("shooter_name"),
        r[9].alias("goalie_name"),
        r[10].alias("shot_type"),
        _flag(r[11]).alias("empty_net"),
        r[12].alias("strength"),
        _flag(r[13]).alias("is_home"),
    )


def archive_shots_path(store: str) -> str:
    """The archive's part of the shot table."""
    return f"{store}/shots/source=archive"


def write_archive_shots(spark: SparkSession, migrated: DataFrame, store: str) -> None:
    """Put migrated rows into the shot table, as its archive source.

    Rows of the files given replace those stored; other files of the same
    partitions stay.
    """
    from rinkframe.sources.storage import overwrite_partitions, path_exists

    season = F.substring(F.col("game_id").cast("string"), 1, 4).try_cast("int")
    block = game_block_of("game_id", schemas.GAME_BLOCK_SIZE)
    rows = migrated.select(
        "*", season.alias("season"), game_type_of("game_id").alias("game_type"), block.alias("game_block")
    )
    again = path_exists(spark, archive_shots_path(store))
    if again:
        stored = in_touched_blocks(spark.read.schema(rows.schema).parquet(archive_shots_path(store)), rows)
        rows = stored.join(rows.select("file_name").distinct(), "file_name", "left_anti").unionByName(rows)
    overwrite_partitions(rows, archive_shots_path(store), schemas.SHOT_PARTITIONS, cut_lineage=again)


def union_shots(feed_shots: DataFrame, archive_rows: DataFrame) -> DataFrame:
    """New and archived shots in one table by column name; duplicates are kept.

    Archive rows get their season and game type from the game id and NULL for
    the columns only the feed has; feed rows get NULL file and line.
    """
    gid = F.col("game_id").cast("string")
    archive = archive_rows.select(
        F.lit("archive").alias("source"),
        F.substring(gid, 1, 4).try_cast("int").alias("season"),
        game_type_of("game_id").alias("game_type"),
        *[c for c in ARCHIVE_COLUMNS],
    )
    feed = feed_shots.select(F.lit("feed").alias("source"), *feed_shots.columns)
    combined = feed.unionByName(archive, allowMissingColumns=True)
    return combined.select(
        "source", "season", "game_type", "game_id",
        F.col("play_idx").cast("int").alias("play_idx"),
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        "event_id", "sort_order", "time_in_period", "period", "situation_code", "event_type",
        "owner_team_id", "is_home", "team", "x", "y", "shooter_id", "shooter_name", "goalie_id",
        "goalie_name", "shot_type", "empty_net", "strength",
    )


def shot_csv_rows(shots: DataFrame, keep_order: bool = False) -> DataFrame:
    """The shot table as archive text, one row per shot, NULL text fields empty."""

    def text(c) -> F.Column:
        return F.coalesce(c.cast("string"), F.lit(""))

    coords = F.format_string("(%s, %s)", format_coordinate("x"), format_coordinate("y"))
    return shots.select(
        F.format_string("season_%d_%d.csv", F.col("season"), F.col("game_id")).alias("file_name"),
        text(F.col("game_id")).alias("id"),
        text(F.col("sort_order")).alias("sort_order"),
        text(F.col("time_in_period")).alias("time"),
        text(F.col("period")).alias("period"),
        text(F.col("event_id")).alias("event_id"),
        text(F.col("team")).alias("team"),
        text(F.col("event_type")).alias("type"),
        coords.alias("coordinates"),
        text(F.col("shooter_name")).alias("shooter_id"),
        text(F.col("goalie_name")).alias("goalie_id"),
        text(F.col("shot_type")).alias("shot_type"),
        text(python_bool_text("empty_net")).alias("empty_net"),
        text(F.col("strength")).alias("force_type"),
        text(python_bool_text("is_home")).alias("home"),
        *([F.col("play_idx").alias("_order")] if keep_order else []),
    )


def shot_csv_path(store: str) -> str:
    return f"{store}/shot_csv"


def export_shot_csv(spark: SparkSession, shots: DataFrame, store: str, games: DataFrame | None = None) -> DataFrame:
    """Write one CSV file per game with the archive header; return the rows written.

    Rows are shuffled by file name so each game's rows land in one task and
    one file, in play order, under a `file_name=...` folder. Rewriting replaces
    only the folders of the games given. `games` lists them, shotless ones
    included: a game that has a file and has lost all its shots gets a file with
    one empty record in its place.
    """
    from rinkframe.sources.storage import path_exists

    text = shot_csv_rows(shots)
    keyed = shot_csv_rows(shots, keep_order=True)
    headed = keyed.select(
        "file_name",
        "_order",
        *[F.col(c).alias(h) for c, h in zip(text.columns[1:], schemas.SHOT_CSV_HEADER)],
    )
    if games is not None and path_exists(spark, shot_csv_path(store)):
        name = F.format_string("season_%d_%d.csv", F.col("season"), F.col("game_id")).alias("file_name")
        files = spark.read.schema("line string, file_name string").csv(shot_csv_path(store)).select("file_name").distinct()
        shotless = games.select(name).join(files, "file_name", "left_semi").join(text, "file_name", "left_anti")
        headed = headed.unionByName(shotless, allowMissingColumns=True)
    (
        headed.repartition("file_name")
        .sortWithinPartitions("file_name", "_order")
        .drop("_order")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", "true")
        .option("emptyValue", "")
        .option("nullValue", "")
        .partitionBy("file_name")
        .csv(shot_csv_path(store))
    )
    return text
