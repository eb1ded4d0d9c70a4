"""Corrections of final games and the season report, on made-up fetches and the test tables."""

from __future__ import annotations

import datetime as dt
import json

from rinkframe import schemas
from rinkframe.operators.corrections import game_correction_log
from rinkframe.plans import jobs
from rinkframe.sources.games import validate_game_feed

GAME = 20190200001


def _fetch(hour: int, plays: list | None, state: str = "OFF"):
    """A made-up fetch of one game at some hour."""
    body = {"id": GAME, "gameState": state} | ({} if plays is None else {"plays": plays})
    return ("season_2019_1.json", GAME, 2019, dt.datetime(2020, 1, 1, hour), 200, json.dumps(body))


def _play(event_id, kind="shot-on-goal", **details):
    return {"eventId": event_id, "typeDescKey": kind, "details": details}


def test_each_version_is_compared_with_the_one_before(spark):
    first = [_play(1, xCoord=5), _play(2), _play(None)]
    feed = spark.createDataFrame([
        _fetch(1, [_play(9)], "LIVE"),
        _fetch(2, first), _fetch(2, first),
        _fetch(3, first),
        _fetch(4, [_play(1, "goal", xCoord=6), _play(3), _play(3, "hit")]),
        _fetch(5, None),
    ], schemas.GAME_FEED)
    rows = game_correction_log(validate_game_feed(feed)).collect()
    found = {(r["fetched_at"].hour, r["event_id"], r["change"], tuple(r["fields"] or ())) for r in rows}
    assert len(rows) == len(found) and found == {
        (4, 1, "changed", ("event_type", "x")), (4, 2, "removed", ()), (4, 3, "added", ()),
        (5, 1, "removed", ()), (5, 3, "removed", ()),
    }
    changed = next(r for r in rows if r["change"] == "changed")
    assert (changed["old_event_type"], changed["new_event_type"], changed["old_x"], changed["new_x"]) == ("shot-on-goal", "goal", 5, 6)


def test_report_compares_neighbouring_listed_seasons(spark, small_dir):
    rows = jobs.season_scoring_report(spark, small_dir, [2020, 2018, 2019, 2018]).collect()
    rates = {(r["season"], r["chart"], r["item"]): r["goal_rate"] for r in rows}
    assert len(rates) == len(rows) and {r["chart"] for r in rows} == {"shot_type", "distance", "type_distance"}
    for r in rows:
        before = rates.get((r["season"] - 1, r["chart"], r["item"]))
        expected = None if before is None or r["goal_rate"] is None else r["goal_rate"] - before
        assert r["rate_change"] == expected
