"""Column expressions shared by the jobs.

Every function here returns a `Column` built from Spark's built-in functions,
so it runs inside whole-stage code generation with no Python on executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# Goal lines: the nets sit at x = -89 and x = +89 feet, y = 0.
NET_X = 89.0

# Characters JSON allows around a document.
JSON_WHITESPACE = " \t\n\r"


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def game_type_of(game_id: Column | str) -> Column:
    """Two-digit game type: characters 5 and 6 of the decimal game id."""
    return F.substring(col_or_name(game_id).cast("string"), 5, 2)


def game_block_of(game_id: Column | str, size: int = 1000) -> Column:
    """Block of `size` consecutive game ids; with 5-digit game numbers a block
    never spans two seasons or game types."""
    return F.floor(col_or_name(game_id) / size).cast("bigint")


def one_json_object(text: Column | str, schema: StructType) -> Column:
    """The text parsed by `schema` if it is exactly one JSON object, else NULL.

    Spark's JSON reader stops after the first value and by default takes single
    quotes and NaN. Parsed as the only element of an array, a text with anything
    before or after the object fails or gives more elements.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    array = F.from_json(F.concat(F.lit("["), col_or_name(text), F.lit("]")), ArrayType(schema), strict)
    return F.when(F.size(array) == 1, array[0])


def distance_to_nearer_net(x: Column | str, y: Column | str) -> Column:
    """Distance in feet from (x, y) to the nearer net; NULL when x or y is NULL."""
    dx = F.abs(col_or_name(x)) - F.lit(NET_X)
    yy = col_or_name(y)
    return F.sqrt(dx * dx + yy * yy)


def clock_seconds(time_in_period: Column | str) -> Column:
    """'MM:SS' as seconds into the period; NULL when the text does not match."""
    t = col_or_name(time_in_period)
    ok = t.rlike(r"^[0-9]+:[0-9]+$")
    mm = F.regexp_extract(t, r"^([0-9]+):", 1).try_cast("int")
    ss = F.regexp_extract(t, r":([0-9]+)$", 1).try_cast("int")
    return F.when(ok, mm * 60 + ss).cast("int")


def strength_label(
    situation_code: Column | str,
    owner_team_id: Column | str,
    home_team_id: Column | str,
    away_team_id: Column | str,
) -> Column:
    """Manpower situation of the shooting side from the four-character code.

    Characters are away goalies, away skaters, home skaters, home goalies. A
    code whose first four characters are not all digits gives 'Unknown'.
    """
    code = col_or_name(situation_code)
    owner = col_or_name(owner_team_id)
    usable = F.coalesce(code.rlike(r"^[0-9]{4}"), F.lit(False))
    away_goalie = F.substring(code, 1, 1).try_cast("int")
    away_skaters = F.substring(code, 2, 1).try_cast("int")
    home_skaters = F.substring(code, 3, 1).try_cast("int")
    home_goalie = F.substring(code, 4, 1).try_cast("int")
    away_ahead = away_skaters > home_skaters
    ahead_team = F.when(away_ahead, col_or_name(away_team_id)).otherwise(col_or_name(home_team_id))
    ahead_goalie = F.when(away_ahead, away_goalie).otherwise(home_goalie)
    owner_ahead = F.coalesce(owner == ahead_team, F.lit(False))
    return (
        F.when(~usable, F.lit("Unknown"))
        .when(away_skaters == home_skaters, F.lit("Even Strength"))
        .when(owner_ahead & (ahead_goalie == 1), F.lit("Power Play"))
        .when(owner_ahead, F.lit("Empty Net Power Play"))
        .otherwise(F.lit("Shorthanded"))
    )


def empty_net_flag(
    goalie_name: Column | str, situation_code: Column | str, is_home: Column | str
) -> Column:
    """Empty net as the shot table defines it; never NULL.

    True when the goalie's name is unknown, or when the defending goalie digit
    of the code is '0': the first character for a home shot, else the fourth.
    """
    code = col_or_name(situation_code)
    defending = F.when(col_or_name(is_home), F.substring(code, 1, 1)).otherwise(
        F.substring(code, 4, 1)
    )
    return col_or_name(goalie_name).isNull() | F.coalesce(defending == "0", F.lit(False))


_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_COORDS_STRICT = rf"^\(({_DECIMAL}), ?({_DECIMAL})\)$"
_COORDS_INTEGERS = r"^\((-?[0-9]+),\s*(-?[0-9]+)\)"


def parse_coordinates(text: Column | str, integers_only: bool = False) -> tuple[Column, Column]:
    """Parse '(x, y)' coordinate text into two doubles, both NULL when invalid.

    By default the text, trimmed of outer spaces, must be exactly '(a, b)' or
    '(a,b)' with signed decimals. With `integers_only` the untrimmed text must
    start with two integers in parentheses; anything after them is ignored.
    Text is matched, never evaluated.
    """
    t = col_or_name(text)
    if integers_only:
        pattern, subject = _COORDS_INTEGERS, t
    else:
        pattern, subject = _COORDS_STRICT, F.trim(t)
    ok = F.coalesce(subject.rlike(pattern), F.lit(False))
    x = F.when(ok, F.regexp_extract(subject, pattern, 1).try_cast("double"))
    y = F.when(ok, F.regexp_extract(subject, pattern, 2).try_cast("double"))
    both = x.isNotNull() & y.isNotNull()
    return F.when(both, x), F.when(both, y)


def format_coordinate(value: Column | str) -> Column:
    """A coordinate as archive text: no decimals when whole, 'None' when NULL."""
    v = col_or_name(value)
    return (
        F.when(v.isNull(), F.lit("None"))
        .when(v == F.floor(v), F.floor(v).cast("bigint").cast("string"))
        .otherwise(v.cast("string"))
    )


def python_bool_text(flag: Column | str) -> Column:
    """Boolean as 'True' / 'False' text, NULL stays NULL."""
    b = col_or_name(flag)
    return F.when(b, F.lit("True")).when(~b, F.lit("False"))
