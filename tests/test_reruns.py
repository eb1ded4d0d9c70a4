"""Runs in parts, strict parsing, and filters that reach the scan. All documents here are made up."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import http.client
import io
import os

import pytest
from pyspark.sql import functions as F

from rinkframe import schemas
from rinkframe.operators import shots as shot_ops
from rinkframe.plans import jobs
from rinkframe.sources import archive, fetch
from rinkframe.sources import games as game_store
from rinkframe.sources.players import build_player_dimension

from tests import golden


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def _plan(df):
    return df._jdf.queryExecution().toString()


@pytest.fixture(scope="module")
def folder_dir(spark, small_dir, scratch):
    """The small tables with each feed stored as a folder of part files."""
    folder = os.path.join(scratch, "as-folders")
    for table, schema in (("game_feed", schemas.GAME_FEED), ("player_feed", schemas.PLAYER_FEED)):
        spark.read.schema(schema).parquet(f"{small_dir}/{table}.parquet").repartition(3).write.parquet(f"{folder}/{table}.parquet")
    return folder


def test_streams_read_feeds_stored_as_folders(spark, small_dir, folder_dir):
    columns = ["game_id", "season", "game_type", "fetched_at", "n_plays"]
    assert _sorted(jobs.stream_game_ingest(spark, folder_dir).select(columns)) == _sorted(
        jobs.ingest_game_documents(spark, small_dir).select(columns)
    )
    assert _sorted(jobs.stream_player_dimension(spark, folder_dir)) == _sorted(jobs.build_player_dimension(spark, small_dir))
    keys = ["game_id", "play_idx", "event_type", "team", "strength", "empty_net"]
    assert _sorted(jobs.stream_shot_table(spark, folder_dir).select(keys)) == _sorted(
        jobs.build_shot_table(spark, small_dir).select(keys)
    )
    assert _sorted(jobs.live_game_scoreboard(spark, folder_dir)) == _sorted(jobs.live_game_scoreboard(spark, small_dir))


def test_strict_json_verdicts(spark):
    bodies = [
        ("{'id': 20160200001}", "invalid", None, None),
        ('{"id": 20160200001, "x": NaN}', "invalid", None, None),
        ('{"id": 20160200001}{"id": 20160200001}', "invalid", None, None),
        ('{"id": 20160200001},{"id": 20160200001}', "invalid", None, None),
        ('{"id": 20160200001, "plays": [1, 2]}', "valid", True, 2),
        ('{"id": 20160200001, "plays": null}', "valid", False, None),
    ]
    rows = [golden.feed_row(None, body=b[0], at=dt.datetime(2024, 1, 1, 0, i)) for i, b in enumerate(bodies)]
    got = game_store.validate_game_feed(spark.createDataFrame(rows, schemas.GAME_FEED)).orderBy("fetched_at").collect()
    assert [(r["verdict"], r["has_plays"], r["n_plays"]) for r in got] == [b[1:] for b in bodies]
    profiles = ["{'playerId': 1}", '{"playerId": 2}{"playerId": 2}', '{"playerId": 3, "x": NaN}', '{"playerId": 4}']
    feed = [(i + 1, dt.datetime(2024, 1, 1), 200, body) for i, body in enumerate(profiles)]
    players = build_player_dimension(spark.createDataFrame(feed, schemas.PLAYER_FEED))
    assert [r["player_id"] for r in players.collect()] == [4]


def test_growing_feed_ends_like_one_run(spark, fresh_store):
    rows = [
        golden.feed_row(golden.game_document(), at=dt.datetime(2024, 7, 1)),
        golden.feed_row(None, body="{broken", at=dt.datetime(2024, 7, 2)),
        golden.feed_row(golden.game_document(shots=golden.SHOTS[:3]), at=dt.datetime(2024, 7, 3)),
        golden.feed_row(None, body="{broken too", at=dt.datetime(2024, 7, 4)),
    ]
    make = lambda some: spark.createDataFrame(some, schemas.GAME_FEED)
    game_store.ingest_game_documents(spark, make(rows[:2]), f"{fresh_store}/parts")
    parts = game_store.ingest_game_documents(spark, make(rows), f"{fresh_store}/parts")
    once = game_store.ingest_game_documents(spark, make(rows), f"{fresh_store}/once")
    assert _sorted(parts) == _sorted(once)
    assert parts.first()["fetch_count"] == 4
    # Later rows alone keep what earlier runs put aside.
    game_store.ingest_game_documents(spark, make(rows[:2]), f"{fresh_store}/apart")
    game_store.ingest_game_documents(spark, make(rows[2:]), f"{fresh_store}/apart")
    bad = [_sorted(spark.read.parquet(game_store.quarantine_path(f"{fresh_store}/{s}"))) for s in ("parts", "once", "apart")]
    assert len(bad[0]) == 2 and bad[0] == bad[1] == bad[2]


def test_merge_reads_only_touched_blocks(spark, fresh_store):
    first = [golden.feed_row(golden.game_document(game_id=g), game_id=g) for g in (20160200001, 20160201500)]
    stored = game_store.ingest_game_documents(spark, spark.createDataFrame(first, schemas.GAME_FEED), fresh_store)
    fresh = game_store.current_games(spark.createDataFrame(first[:1], schemas.GAME_FEED))
    merged = game_store.merge_latest(stored, fresh)
    assert [r["game_id"] for r in merged.collect()] == [20160200001]
    filters = [line for line in _plan(merged).splitlines() if "PartitionFilters" in line]
    assert any("game_block" in line.split("PartitionFilters: [")[1].split("]")[0] for line in filters)


def test_season_choice_reaches_the_feed_scan(spark, small_dir):
    chosen = [
        jobs.select_season_team(spark, small_dir), jobs.browse_event(spark, small_dir, season=2017),
        jobs.shot_type_summary(spark, small_dir, seasons=[2018]), jobs.shot_grid(spark, small_dir, seasons=[2018]),
    ]
    for df in chosen:
        assert any("PushedFilters" in line and "season" in line.split("PushedFilters")[1] for line in _plan(df).splitlines())
    every = jobs.shot_type_summary(spark, small_dir).where("season = 2018")
    assert _sorted(chosen[2]) == _sorted(every)


def _archive_lines(spark, files):
    rows = [(name, number, line) for name, lines in files.items() for number, line in enumerate([archive.HEADER_LINE, *lines], 1)]
    return spark.createDataFrame(rows, schemas.LEGACY_SHOT_LINES)


def test_archive_quoting_and_second_file_of_a_season(spark, fresh_store):
    line = '2012020001,7,01:02,1,9,"Club ""A"", North",goal,"(-86, 4)",Ann,,Wrist,True,Even,False'
    one = archive.migrate_legacy_shot_csv(_archive_lines(spark, {"season_2012_2012020001.csv": [line]}))
    row, fields = one.first(), next(csv.reader(io.StringIO(line)))
    assert (row["team"], row["x"], row["y"], row["shooter_name"]) == (fields[5], -86.0, 4.0, fields[8])
    other = archive.migrate_legacy_shot_csv(_archive_lines(spark, {"season_2012_2012020002.csv": [line.replace("020001", "020002")]}))
    for part in (one, other, other):
        archive.write_archive_shots(spark, part, fresh_store)
    stored = spark.read.parquet(f"{fresh_store}/shots")
    assert sorted((r["file_name"], r["source"]) for r in stored.collect()) == [
        ("season_2012_2012020001.csv", "archive"), ("season_2012_2012020002.csv", "archive")
    ]


def test_export_replaces_the_file_of_a_game_that_lost_its_shots(spark, fresh_store, small_dir):
    shots = jobs.FeedContext(spark, small_dir).shots
    games = shots.select("season", "game_id").distinct().orderBy("game_id").limit(2).collect()
    given = spark.createDataFrame(games)
    some = shots.join(given.select("game_id"), "game_id", "left_semi")
    archive.export_shot_csv(spark, some, fresh_store, given)
    archive.export_shot_csv(spark, some.where(F.col("game_id") == games[0]["game_id"]), fresh_store, given)
    sizes = {}
    for game in games:
        name = f"season_{game['season']}_{game['game_id']}.csv"
        (path,) = glob.glob(f"{archive.shot_csv_path(fresh_store)}/file_name={name}/*.csv")
        with open(path, encoding="utf-8") as lines:
            sizes[game["game_id"]] = [line for line in csv.reader(lines) if any(line)]
    assert len(sizes[games[0]["game_id"]]) > 1 and len(sizes[games[1]["game_id"]]) == 1


def test_stored_shots_hold_no_marker_rows_without_need(spark, fresh_store):
    players = build_player_dimension(spark.createDataFrame(golden.player_rows(), schemas.PLAYER_FEED))
    feed = spark.createDataFrame([golden.feed_row(golden.game_document())], schemas.GAME_FEED)
    games = game_store.current_games(feed)
    from rinkframe.operators.plays import explode_plays

    for _ in range(2):
        shot_ops.write_shots(spark, shot_ops.build_shot_table(explode_plays(games), players), games, fresh_store)
    assert spark.read.parquet(shot_ops.shots_path(fresh_store)).where("game_id is null").count() == 0


def test_refresh_of_empty_seasons_counts_zero(spark, folder_dir):
    rows = jobs.refresh_season_outputs(spark, folder_dir, [2030]).collect()
    assert {r["rows"] for r in rows if r["season"] == 2030} == {0} and len(rows) == 7


class _Answer:
    """Stands in for a response of the service."""

    status = 200

    def __init__(self, body):
        self.body = body

    def read(self):
        if isinstance(self.body, Exception):
            raise self.body
        return self.body

    def __enter__(self):
        return self

    def __exit__(self, *_):
        return False


def test_http_fetcher_keeps_bodies_and_survives_bad_answers(monkeypatch):
    answers = {
        "s/1": _Answer(b'{"x": 1.50, "y":  2}'), "s/2": _Answer(b"{broken"), "s/3": _Answer(http.client.IncompleteRead(b"{")),
    }
    monkeypatch.setattr(fetch.urllib.request, "urlopen", lambda url, timeout: answers[url])
    get = fetch.http_fetcher("s/{key}")
    assert [get(key) for key in (1, 2, 3)] == [(200, '{"x": 1.50, "y":  2}'), (200, "{broken"), (503, None)]


def test_more_requests_than_responses_held(spark):
    keys = spark.range(0, 3 * fetch.RESPONSES_HELD + 1).withColumnRenamed("id", "game_id")
    fetched = fetch.fetch_documents(keys, "game_id", lambda key: (200, str(key)), partitions=1)
    assert sorted(int(r["body"]) for r in fetched.collect()) == list(range(3 * fetch.RESPONSES_HELD + 1))
