"""Ratings, profiles, possessions, zones, fields and winning chances against brute force. Documents here are made up."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rinkframe import schemas
from rinkframe.operators import fields, profiles, seasons, sequences, win_probability, zones
from rinkframe.plans import jobs
from rinkframe.sources.games import current_games

from tests import golden


def _games(spark, documents):
    rows = [golden.feed_row(doc, game_id=doc["id"]) for doc in documents]
    return current_games(spark.createDataFrame(rows, schemas.GAME_FEED))


def _result(number, home, away, home_score, away_score):
    doc = golden.game_document(game_id=20160200000 + number)
    doc["homeTeam"].update(id=home, score=home_score)
    doc["awayTeam"].update(id=away, score=away_score)
    return doc


def test_ratings_explain_all_results(spark, small_dir):
    games = jobs.FeedContext(spark, small_dir).games
    rating = {(r["season"], r["team_id"]): r for r in seasons.team_ratings(games).collect()}
    terms = defaultdict(list)
    for r in seasons.team_results(games).collect():
        terms[r["season"], r["team_id"]].append((r["scored"] - r["conceded"], rating[r["season"], r["opponent_id"]]["rating"]))
    assert rating.keys() == terms.keys()
    for key, results in terms.items():
        assert rating[key]["rating"] == pytest.approx(sum(m + o for m, o in results) / (len(results) + 1))
        assert rating[key]["schedule"] == pytest.approx(sum(o for _, o in results) / len(results))
        assert rating[key]["average_margin"] == pytest.approx(sum(m for m, _ in results) / len(results))
    for season in {season for season, _ in rating}:
        assert sum(r["rating"] for (s, _), r in rating.items() if s == season) == pytest.approx(0, abs=1e-9)


def test_ratings_do_not_depend_on_the_home_side(spark):
    results = [(1, 10, 20, 3, 1), (2, 20, 30, 2, 4), (3, 30, 10, 1, 2), (4, 10, 20, 5, 0)]
    swapped = [(n, away, home, b, a) for n, home, away, a, b in results]
    rows = [sorted(map(tuple, seasons.team_ratings(_games(spark, [_result(*r) for r in some])).collect())) for some in (results, swapped)]
    assert rows[0] == [pytest.approx(row) for row in rows[1]]


def test_profile_versions_and_the_shots_under_them(spark):
    days = lambda n: dt.datetime(2024, 1, n)
    profile = lambda number, name="Ann": json.dumps({"playerId": 1, "firstName": {"default": name}, "sweaterNumber": number})
    fetches = [(2, profile(7)), (3, profile(7)), (3, profile(7)), (4, None), (5, profile(8)), (6, "{"), (7, profile(7)), (8, profile(7, "ann"))]
    feed = spark.createDataFrame([(1, days(day), 200 if body else 503, body) for day, body in fetches], schemas.PLAYER_FEED)
    shots = spark.createDataFrame([(1, game) for game in (1, 1, 2, 3, 4, 5)], "shooter_id long, game_id long")
    games = spark.createDataFrame([(1, days(1)), (2, days(5)), (3, days(7)), (4, None), (5, days(9))], "game_id long, start_time_utc timestamp")
    rows = profiles.player_profile_history(feed, shots, games).orderBy("valid_from").collect()
    assert [(r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["first_name"], r["sweater_number"], r["shots"]) for r in rows] == [
        (2, 5, "Ann", 7, 2), (5, 7, "Ann", 8, 1), (7, 8, "Ann", 7, 1), (8, None, "ann", 7, 1)
    ]


def test_possessions_cover_each_puck_play_once(spark, small_dir):
    plays = jobs.FeedContext(spark, small_dir).plays.checkpoint()
    chains = sequences.possession_chains(plays).collect()
    puck = plays.where(
        F.col("event_type").isin("faceoff", *sequences.TURNOVERS, *sequences.ATTEMPTS)
        & F.col("owner_team_id").isNotNull() & F.col("period").isNotNull() & F.expr("period_type is distinct from 'SO'")
    )
    assert sum(c["plays"] for c in chains) == puck.count()
    assert sum(c["goals"] for c in chains) == puck.where("event_type = 'goal'").count()
    assert all(c["first_play_idx"] <= c["last_play_idx"] and c["goals"] <= 1 and c["attempts"] <= c["plays"] for c in chains)


def test_fields_of_all_depths(spark):
    doc = golden.game_document()
    doc["Odd key."] = [[], {}, [1, None, True, "x", {"a": 1.5}]]
    counts: Counter = Counter()

    def count(value, path):
        kinds = {"dict": "object", "list": "array", "str": "string", "int": "number", "float": "number", "bool": "boolean", "NoneType": "null"}
        if path:
            counts[path, kinds[type(value).__name__]] += 1
        for key, item in value.items() if isinstance(value, dict) else ():
            count(item, f"{path}.{key}" if path else key)
        for item in value if isinstance(value, list) else ():
            count(item, f"{path}[]")

    count(doc, "")
    assert fields.document_fields(json.dumps(doc, indent=3, sort_keys=True)) == counts
    games = _games(spark, [doc, golden.game_document(game_id=20160200002)])
    rows = {(r["path"], r["type"]): r for r in fields.feed_field_profile(games).collect()}
    assert rows["Odd key.[][].a", "number"]["share"] == 0.5 and rows["plays", "array"]["games"] == 2
    assert rows["Odd key.[]", "array"]["occurrences"] == 2


def test_zones_are_the_connected_cells(spark):
    rng = np.random.default_rng(4)
    bands = np.clip(rng.integers(0, 9, (42, 50)), 2, 6)
    cells = [(2020, "Made up", lat, depth, 0.5, (int(band) - 4) / 4, int(band) if lat else None) for (lat, depth), band in np.ndenumerate(bands)]
    kind = {(lat, depth): np.sign(band - 4) for _, _, lat, depth, _, _, band in cells if band not in (4, None)}
    expected = {}
    for start in sorted(kind):
        if start in expected:
            continue
        waiting, zone = [start], start[0] * 50 + start[1]
        while waiting:
            cell = waiting.pop()
            if cell not in expected:
                expected[cell] = zone
                lat, depth = cell
                around = [(lat + 1, depth), (lat - 1, depth), (lat, depth + 1), (lat, depth - 1)]
                waiting.extend(other for other in around if kind.get(other) == kind[cell])
    maps = spark.createDataFrame(
        pd.DataFrame(cells, columns=["season", "team", "lat_bin", "depth_bin", "smoothed", "normalized", "band"]).astype({"band": "Int64"})
    )
    found = {r["zone_id"]: r for r in zones.shot_hot_zones(maps).collect()}
    assert {zone: r["cells"] for zone, r in found.items()} == Counter(expected.values())
    for zone, row in found.items():
        own = [cell for cell in expected if expected[cell] == zone]
        assert row["kind"] == ("hot" if kind[own[0]] > 0 else "cold") and row["excess"] == pytest.approx(0.5 * len(own))
        assert row["lateral"] == pytest.approx(np.mean([-41.5 + 2 * lat for lat, _ in own]))
        assert abs(row["peak"]) == max(abs(bands[cell] - 4) / 4 for cell in own)


def test_chances_to_win(spark, small_dir):
    games = jobs.FeedContext(spark, small_dir).games.checkpoint()
    scored = win_probability.game_win_probability(games, 2021).collect()
    assert all(0 < r["home_win_probability"] < 1 for r in scored)
    late_lead = [r["home_win_probability"] for r in scored if r["play_idx"] > 200 and r["home_won"]]
    late_loss = [r["home_win_probability"] for r in scored if r["play_idx"] > 200 and r["home_won"] is False]
    assert np.mean(late_lead) > np.mean(late_loss) + 0.2
    # What a held-out game's document says of its result must not matter.
    turned = F.regexp_replace("body", '"score":', '"goals":')
    hidden = games.withColumn("body", F.when(F.col("season") >= 2021, turned).otherwise(F.col("body")))
    key = lambda rows: {(r["game_id"], r["play_idx"]): r["home_win_probability"] for r in rows}
    assert key(win_probability.game_win_probability(hidden, 2021).collect()) == key(scored)
    assert {r["home_win_probability"] for r in win_probability.game_win_probability(games, 2016).collect()} == {None}


def _snapshot(game, second, state="LIVE", status=200):
    doc = golden.game_document(game_id=game, shots=[], with_extras=False) | {"gameState": state}
    return golden.feed_row(doc, game_id=game, at=dt.datetime(2024, 1, 1) + dt.timedelta(seconds=second), status=status)
