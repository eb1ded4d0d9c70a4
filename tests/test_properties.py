"""Randomised checks of the column rules against plain Python statements of them."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rinkframe.functions.columns import distance_to_nearer_net, parse_coordinates, strength_label

HOME, AWAY = 1, 2


def python_strength(code, owner):
    if code is None or not re.match(r"^[0-9]{4}", code):
        return "Unknown"
    c1, c2, c3, c4 = (int(ch) for ch in code[:4])
    if c2 == c3:
        return "Even Strength"
    ahead, goalie = (AWAY, c1) if c2 > c3 else (HOME, c4)
    if owner is not None and owner == ahead:
        return "Power Play" if goalie == 1 else "Empty Net Power Play"
    return "Shorthanded"


codes = st.one_of(
    st.none(),
    st.text(alphabet="0123456 x", min_size=0, max_size=6),
    st.from_regex(r"[01][0-6][0-6][01]", fullmatch=True),
)
owners = st.one_of(st.none(), st.sampled_from([HOME, AWAY, 3]))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(codes, owners), min_size=1, max_size=60))
def test_strength_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "code string, owner bigint")
    got = [r[0] for r in df.select(strength_label("code", "owner", F.lit(HOME), F.lit(AWAY))).collect()]
    assert got == [python_strength(c, o) for c, o in rows]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-100, 100), st.integers(-43, 43)), min_size=1, max_size=60))
def test_distance_and_coordinate_round_trip(spark, points):
    text = [(f"({x}, {y})", x, y) for x, y in points]
    df = spark.createDataFrame(text, "t string, x0 int, y0 int")
    x, y = parse_coordinates("t")
    rows = df.select(x.alias("x"), y.alias("y"), distance_to_nearer_net(x, y).alias("d"), "x0", "y0").collect()
    for r in rows:
        assert (r["x"], r["y"]) == (r["x0"], r["y0"])
        assert math.isclose(r["d"], math.hypot(abs(r["x0"]) - 89, r["y0"]), abs_tol=1e-9)
