"""Stored tables: idempotent reruns, replacement by game, pruning, and streams."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rinkframe import schemas
from rinkframe.operators import plays as play_ops
from rinkframe.operators import shots as shot_ops
from rinkframe.plans import jobs
from rinkframe.sources import games as game_store
from rinkframe.sources.players import build_player_dimension

from tests import golden


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_twice_changes_nothing(spark, fresh_store, small_dir):
    feed = jobs.FeedContext(spark, small_dir).game_feed
    first = _sorted(game_store.ingest_game_documents(spark, feed, fresh_store).drop("body"))
    second = _sorted(game_store.ingest_game_documents(spark, feed, fresh_store).drop("body"))
    assert first == second
    assert len(first) == jobs.FeedContext(spark, small_dir).games.count()


def test_ingest_in_two_parts_equals_one_run(spark, fresh_store, small_dir):
    feed = jobs.FeedContext(spark, small_dir).game_feed
    cut = dt.datetime(2024, 7, 4)
    game_store.ingest_game_documents(spark, feed.where(F.col("fetched_at") < cut), fresh_store)
    merged = game_store.ingest_game_documents(spark, feed.where(F.col("fetched_at") >= cut), fresh_store)
    whole = game_store.current_games(feed)
    assert _sorted(merged.select("game_id", "fetched_at", "n_plays")) == _sorted(
        whole.select("game_id", "fetched_at", "n_plays")
    )


def test_later_valid_fetch_replaces_and_invalid_never_does(spark, fresh_store):
    doc = golden.game_document()
    newer = golden.game_document(shots=golden.SHOTS[:3], with_extras=False)
    rows = [
        golden.feed_row(doc, at=dt.datetime(2024, 7, 1)),
        golden.feed_row(newer, at=dt.datetime(2024, 7, 2)),
        golden.feed_row(None, at=dt.datetime(2024, 7, 3), body='{"id": 20160200001, "plays": ['),
        golden.feed_row(None, at=dt.datetime(2024, 7, 4), status=503, body="<html>busy</html>"),
    ]
    feed = spark.createDataFrame(rows, schemas.GAME_FEED)
    verdicts = [r["verdict"] for r in game_store.validate_game_feed(feed).orderBy("fetched_at").collect()]
    assert verdicts == ["valid", "valid", "invalid", "failed"]
    current = game_store.current_games(feed).collect()
    assert len(current) == 1 and current[0]["n_plays"] == 3 and current[0]["fetch_count"] == 4


def test_validation_edge_bodies(spark):
    # made-up bodies for the test: padded, trailing text, string id, wrong id, non-array plays
    doc = '{"id": 20160200001, "plays": []}'
    bodies = [
        ("  \n" + doc + "\n ", "valid", True, 0),
        (doc + " trailing", "invalid", None, None),
        ('{"id": "20160200001", "plays": []}', "invalid", None, None),
        ('{"id": 20160200002, "plays": []}', "invalid", None, None),
        ('{"ID": 20160200001}', "invalid", None, None),
        ('{"id": 20160200001, "plays": 5}', "valid", False, None),
        ('{"id": 20160200001}', "valid", False, None),
        ("[" + doc + "]", "invalid", None, None),
    ]
    rows = [golden.feed_row(None, body=b, at=dt.datetime(2024, 1, 1, 0, i)) for i, (b, *_rest) in enumerate(bodies)]
    got = game_store.validate_game_feed(spark.createDataFrame(rows, schemas.GAME_FEED)).orderBy("fetched_at").collect()
    assert [(r["verdict"], r["has_plays"], r["n_plays"]) for r in got] == [tuple(b[1:]) for b in bodies]


def test_rewritten_game_gets_exactly_its_new_shots(spark, fresh_store):
    players = build_player_dimension(spark.createDataFrame(golden.player_rows(), schemas.PLAYER_FEED))
    other = golden.game_document(game_id=20160200002)

    def run(docs):
        feed = spark.createDataFrame(
            [golden.feed_row(d, game_id=d["id"]) for d in docs], schemas.GAME_FEED
        )
        games = game_store.current_games(feed)
        shots = shot_ops.build_shot_table(play_ops.explode_plays(games), players)
        shot_ops.write_shots(spark, shots, games, fresh_store)
        return shot_ops.read_shots(spark, fresh_store)

    first = run([golden.game_document(), other])
    assert first.count() == 20
    smaller = golden.game_document(shots=golden.SHOTS[:4], with_extras=False)
    second = run([smaller])
    counts = {r["game_id"]: r["count"] for r in second.groupBy("game_id").count().collect()}
    assert counts == {20160200001: 4, 20160200002: 10}


def test_read_shots_prunes_and_absent_season_is_empty(spark, small_dir):
    df = jobs.read_shots(spark, small_dir, seasons=[2016, 2024])
    assert {r["season"] for r in df.select("season").distinct().collect()} == {2016}
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "season" in plan
    assert jobs.read_shots(spark, small_dir, seasons=[2024]).count() == 0


def test_read_game_documents_takes_season_from_file_name(spark, small_dir):
    df = jobs.read_game_documents(spark, small_dir, seasons=[2017, 2030])
    seasons = {r["season"] for r in df.collect()}
    assert seasons == {2017}


def test_streams_end_where_batch_jobs_end(spark, small_dir):
    batch_games = _sorted(
        jobs.ingest_game_documents(spark, small_dir).select("game_id", "season", "game_type", "fetched_at", "n_plays")
    )
    streamed = _sorted(
        jobs.stream_game_ingest(spark, small_dir).select("game_id", "season", "game_type", "fetched_at", "n_plays")
    )
    assert streamed == batch_games
    assert _sorted(jobs.stream_player_dimension(spark, small_dir)) == _sorted(jobs.build_player_dimension(spark, small_dir))
    keys = ["game_id", "play_idx", "event_type", "team", "strength", "empty_net"]
    assert _sorted(jobs.stream_shot_table(spark, small_dir).select(keys)) == _sorted(
        jobs.build_shot_table(spark, small_dir).select(keys)
    )


def test_refresh_counts_match_outputs(spark, small_dir):
    rows = {(r["output"], r["season"]): r["rows"] for r in jobs.refresh_season_outputs(spark, small_dir, [2016, 2030]).collect()}
    assert rows[("goal_rate_by_distance_bin", 2016)] == 21
    assert rows[("games", 2030)] == 0 and rows[("team_shot_map", 2030)] == 0
    shots_2016 = jobs.build_shot_table(spark, small_dir).where(F.col("season") == 2016).count()
    assert rows[("shots", 2016)] == shots_2016
    assert rows[("players", None)] == jobs.build_player_dimension(spark, small_dir).count()


def test_upsert_rewrites_only_touched_blocks(spark, fresh_store):
    import glob
    import os

    first = [golden.feed_row(golden.game_document(game_id=g), game_id=g) for g in (20160200001, 20160201500)]
    game_store.ingest_game_documents(spark, spark.createDataFrame(first, schemas.GAME_FEED), fresh_store)

    def files(block):
        return sorted(glob.glob(os.path.join(game_store.games_path(fresh_store), "season=2016", f"game_block={block}", "*.parquet")))

    untouched_before = files(20160201)
    assert untouched_before and files(20160200)
    later = golden.game_document(game_id=20160200001, shots=golden.SHOTS[:2], with_extras=False)
    update = [golden.feed_row(later, game_id=20160200001, at=dt.datetime(2024, 8, 1))]
    stored = game_store.ingest_game_documents(spark, spark.createDataFrame(update, schemas.GAME_FEED), fresh_store)
    assert files(20160201) == untouched_before
    assert {r["game_id"]: r["n_plays"] for r in stored.collect()} == {20160200001: 2, 20160201500: 13}


def _arriving_newest_first(spark, small_dir, folder, table, schema, parts=5):
    """The feed split into files that arrive newest first, so later batches hold older fetches."""
    import glob
    import os

    feed = spark.read.schema(schema).parquet(f"{small_dir}/{table}.parquet")
    feed.repartitionByRange(parts, "fetched_at").write.parquet(folder)
    files = sorted(glob.glob(os.path.join(folder, "part-*.parquet")))
    stamps = {}
    for path in files:
        newest = spark.read.parquet(path).agg(F.max("fetched_at")).first()[0]
        stamps[path] = newest
    for i, path in enumerate(sorted(files, key=lambda p: stamps[p] or dt.datetime.min, reverse=True)):
        os.utime(path, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
    return len(files)


def test_block_emptied_when_its_only_game_loses_every_shot(spark, fresh_store):
    players = build_player_dimension(spark.createDataFrame(golden.player_rows(), schemas.PLAYER_FEED))

    def run(doc):
        feed = spark.createDataFrame([golden.feed_row(doc, game_id=doc["id"])], schemas.GAME_FEED)
        games = game_store.current_games(feed)
        shots = shot_ops.build_shot_table(play_ops.explode_plays(games), players)
        shot_ops.write_shots(spark, shots, games, fresh_store)
        return shot_ops.read_shots(spark, fresh_store)

    assert run(golden.game_document(game_id=20160207001)).count() == 10
    assert run(golden.game_document(game_id=20160207001, shots=[], with_extras=True)).count() == 0
