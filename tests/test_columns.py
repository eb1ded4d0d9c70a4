"""Column rules on small made-up rows, including malformed values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rinkframe.functions.columns import (
    clock_seconds,
    empty_net_flag,
    parse_coordinates,
    strength_label,
)

COORDS = [
    ("(85, -1)", (85.0, -1.0), (85.0, -1.0)),
    ("(85,-1)", (85.0, -1.0), (85.0, -1.0)),
    ("(85.0, -1.0)", (85.0, -1.0), (None, None)),
    (" (85, -1)", (85.0, -1.0), (None, None)),
    ("(85, -1)x", (None, None), (85.0, -1.0)),
    ("(None, None)", (None, None), (None, None)),
    ("(85, None)", (None, None), (None, None)),
    (None, (None, None), (None, None)),
    ("__import__('os')", (None, None), (None, None)),
]


@pytest.mark.parametrize("integers_only", [False, True])
def test_coordinates(spark, integers_only):
    df = spark.createDataFrame([(t,) for t, _, _ in COORDS], "t string")
    x, y = parse_coordinates("t", integers_only=integers_only)
    got = [(r["x"], r["y"]) for r in df.select(x.alias("x"), y.alias("y")).collect()]
    want = [i if integers_only else d for _, d, i in COORDS]
    assert got == want


def test_strength_rules(spark):
    rows = [
        ("1551", 1, "Even Strength"),
        ("1541", 2, "Power Play"),          # away ahead, owner away, own goalie in
        ("0651", 2, "Empty Net Power Play"),
        ("1541", 1, "Shorthanded"),
        ("1451", 1, "Power Play"),          # home ahead, owner home
        ("1450", 1, "Empty Net Power Play"),
        ("1451", 99, "Shorthanded"),        # owner neither team
        ("1451", None, "Shorthanded"),
        ("15511", 1, "Even Strength"),      # characters after four are ignored
        ("155", 1, "Unknown"),
        ("15 1", 1, "Unknown"),
        ("", 1, "Unknown"),
        (None, 1, "Unknown"),
    ]
    df = spark.createDataFrame(rows, "code string, owner bigint, want string")
    got = df.select(strength_label("code", "owner", F.lit(1), F.lit(2)).alias("s"), "want").collect()
    assert [r["s"] for r in got] == [r["want"] for r in got]


def test_empty_net_rules(spark):
    rows = [
        ("Hal", "1551", True, False),
        ("Hal", "0551", True, True),     # home shot: first character
        ("Hal", "0551", False, False),
        ("Hal", "1550", False, True),    # away shot: fourth character
        (None, "1551", True, True),      # unknown goalie counts as empty net
        ("Hal", None, True, False),
        ("Hal", "15", False, False),
    ]
    df = spark.createDataFrame(rows, "g string, code string, home boolean, want boolean")
    got = df.select(empty_net_flag("g", "code", "home").alias("e"), "want").collect()
    assert [r["e"] for r in got] == [r["want"] for r in got]


def test_clock_seconds(spark):
    df = spark.createDataFrame([("00:00",), ("12:34",), ("1:05",), ("xx",), ("12:34:56",), (None,)], "t string")
    assert [r[0] for r in df.select(clock_seconds("t")).collect()] == [0, 754, 65, None, None, None]
