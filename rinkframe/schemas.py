"""Declared schemas for every table the engine reads or writes.

Nothing is inferred: raw feeds, JSON documents and stored tables all get an
explicit schema, so a malformed value becomes NULL instead of changing a type.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


def _named_text() -> T.StructType:
    return _struct(("default", T.StringType()))


# ---------------------------------------------------------------- raw feeds

GAME_FEED = _struct(
    ("file_name", T.StringType()),
    ("game_id", T.LongType()),
    ("season", T.IntegerType()),
    ("fetched_at", T.TimestampType()),
    ("status", T.IntegerType()),
    ("body", T.StringType()),
)

PLAYER_FEED = _struct(
    ("player_id", T.LongType()),
    ("fetched_at", T.TimestampType()),
    ("status", T.IntegerType()),
    ("body", T.StringType()),
)

LEGACY_SHOT_LINES = _struct(
    ("file_name", T.StringType()),
    ("line_no", T.IntegerType()),
    ("line", T.StringType()),
)

# ------------------------------------------------------------ JSON documents

# Identity and number of plays of a game body. `id` is read as a double so that a
# JSON string id is rejected while an integral number of any spelling is kept.
GAME_VALIDITY = _struct(("id", T.DoubleType()), ("plays", T.ArrayType(T.StructType([]))))

# Plays of any kind, for the rare body whose `plays` are not all objects.
GAME_PLAYS = _struct(("plays", T.ArrayType(T.StringType())))

# State and play count of a chosen current body.
GAME_STATE = _struct(("gameState", T.StringType()), ("plays", T.ArrayType(T.StructType([]))))

# Syntax-only check: any JSON object passes.
ANY_OBJECT = T.StructType([])

TEAM = _struct(
    ("id", T.LongType()),
    ("abbrev", T.StringType()),
    ("name", _named_text()),
    ("score", T.IntegerType()),
    ("sog", T.IntegerType()),
    ("shootoutGoals", T.IntegerType()),
    ("shootoutAttempts", T.IntegerType()),
)

PLAY_DETAILS = _struct(
    ("xCoord", T.DoubleType()),
    ("yCoord", T.DoubleType()),
    ("shotType", T.StringType()),
    ("shootingPlayerId", T.LongType()),
    ("scoringPlayerId", T.LongType()),
    ("goalieInNetId", T.LongType()),
    ("eventOwnerTeamId", T.LongType()),
)

PLAY = _struct(
    ("eventId", T.LongType()),
    ("sortOrder", T.IntegerType()),
    ("timeInPeriod", T.StringType()),
    ("periodDescriptor", _struct(("number", T.IntegerType()), ("periodType", T.StringType()))),
    ("situationCode", T.StringType()),
    ("homeTeamDefendingSide", T.StringType()),
    ("typeDescKey", T.StringType()),
    ("details", PLAY_DETAILS),
)

# The fields of a game document that any job reads. Catalyst prunes the ones a
# given job does not use, so a narrow job parses a narrow document.
GAME_DOCUMENT = _struct(
    ("id", T.LongType()),
    ("gameDate", T.StringType()),
    ("startTimeUTC", T.StringType()),
    ("gameState", T.StringType()),
    ("otInUse", T.BooleanType()),
    ("shootoutInUse", T.BooleanType()),
    ("homeTeam", TEAM),
    ("awayTeam", TEAM),
    ("plays", T.ArrayType(PLAY)),
)

# A goal as a snapshot of its game shows it.
GOAL_PLAY = _struct(
    ("eventId", T.LongType()),
    ("typeDescKey", T.StringType()),
    ("timeInPeriod", T.StringType()),
    ("periodDescriptor", _struct(("number", T.IntegerType()))),
    ("details", _struct(
        ("eventOwnerTeamId", T.LongType()),
        ("shootingPlayerId", T.LongType()),
        ("scoringPlayerId", T.LongType()),
        ("homeScore", T.IntegerType()),
        ("awayScore", T.IntegerType()),
    )),
)

# How a final game ended.
GAME_RESULT = _struct(
    ("gameOutcome", _struct(("lastPeriodType", T.StringType()))),
    ("homeTeam", TEAM),
    ("awayTeam", TEAM),
)

# The players that plays of any type name, and the minutes of a penalty.
PLAY_ROLES = _struct(
    ("plays", T.ArrayType(_struct(
        ("typeDescKey", T.StringType()),
        ("details", _struct(
            ("duration", T.IntegerType()),
            *[(name, T.LongType()) for name in (
                "shootingPlayerId", "scoringPlayerId", "assist1PlayerId", "assist2PlayerId", "hittingPlayerId",
                "blockingPlayerId", "playerId", "winningPlayerId", "losingPlayerId", "committedByPlayerId",
            )],
        )),
    ))),
)

PLAYER_PROFILE = _struct(
    ("playerId", T.LongType()),
    ("firstName", _named_text()),
    ("lastName", _named_text()),
    ("position", T.StringType()),
    ("currentTeamId", T.LongType()),
    ("sweaterNumber", T.IntegerType()),
)

# ------------------------------------------------------------- stored tables

GAMES = _struct(
    ("game_id", T.LongType()),
    ("file_name", T.StringType()),
    ("game_type", T.StringType()),
    ("fetched_at", T.TimestampType()),
    ("game_state", T.StringType()),
    ("n_plays", T.IntegerType()),
    ("fetch_count", T.LongType()),
    ("body", T.StringType()),
    ("season", T.IntegerType()),
    ("game_block", T.LongType()),
)

# Stored game tables are partitioned by season and by block of 1,000
# consecutive game ids, so an upsert rewrites only the blocks it touches.
GAME_BLOCK_SIZE = 1000
GAME_PARTITIONS = ["season", "game_block"]
SHOT_PARTITIONS = ["season", "game_type", "game_block"]

PLAYERS = _struct(
    ("player_id", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("position", T.StringType()),
    ("team_id", T.LongType()),
    ("fetched_at", T.TimestampType()),
)

SHOT_COLUMNS = [
    "season", "game_type", "game_id", "play_idx", "event_id", "sort_order",
    "time_in_period", "period", "situation_code", "event_type", "owner_team_id",
    "is_home", "team", "x", "y", "shooter_id", "shooter_name", "goalie_id",
    "goalie_name", "shot_type", "empty_net", "strength",
]

SHOTS = _struct(
    ("game_id", T.LongType()),
    ("play_idx", T.IntegerType()),
    ("event_id", T.LongType()),
    ("sort_order", T.IntegerType()),
    ("time_in_period", T.StringType()),
    ("period", T.IntegerType()),
    ("situation_code", T.StringType()),
    ("event_type", T.StringType()),
    ("owner_team_id", T.LongType()),
    ("is_home", T.BooleanType()),
    ("team", T.StringType()),
    ("x", T.DoubleType()),
    ("y", T.DoubleType()),
    ("shooter_id", T.LongType()),
    ("shooter_name", T.StringType()),
    ("goalie_id", T.LongType()),
    ("goalie_name", T.StringType()),
    ("shot_type", T.StringType()),
    ("empty_net", T.BooleanType()),
    ("strength", T.StringType()),
    ("season", T.IntegerType()),
    ("game_type", T.StringType()),
    ("game_block", T.LongType()),
)

# Header of the archive's per-game shot CSV files, in file order.
SHOT_CSV_HEADER = [
    "ID", "Sort Order", "Time", "Period", "Event ID", "Team", "Type", "Coordinates",
    "Shooter ID", "Goalie ID", "Shot Type", "Empty Net", "Force Type", "Home",
]

SHOT_CSV_LINE = T.StructType(
    [T.StructField(f"c{i}", T.StringType(), True) for i in range(len(SHOT_CSV_HEADER))]
)
