"""The distributed fetcher with a stand-in for the remote service."""

from __future__ import annotations

from pyspark.sql import functions as F

from rinkframe.plans import jobs
from rinkframe.sources.fetch import fetch_documents


def fake_service(key: int):
    # made up for the test: even ids answer with a document, odd ids are unknown
    if key % 2 == 0:
        return 200, '{"playerId": %d, "firstName": {"default": "Test"}}' % key
    return 404, "not found"


def test_fetch_records_status_and_body_per_key(spark, small_dir):
    keys = jobs.missing_players(spark, small_dir).select("player_id")
    fetched = fetch_documents(keys, "player_id", fake_service, partitions=3)
    rows = {r["key"]: r for r in fetched.collect()}
    assert set(rows) == {r["player_id"] for r in keys.collect()}
    for key, row in rows.items():
        assert row["status"] == (200 if key % 2 == 0 else 404)
        assert (row["body"] is not None) == (key % 2 == 0)
        assert row["fetched_at"] is not None
    plan = fetched._jdf.queryExecution().executedPlan().toString()
    assert "MapInPandas" in plan or "PythonMapInArrow" in plan or "MapInArrow" in plan
    assert fetched.where(F.col("status") == 200).count() == sum(1 for k in rows if k % 2 == 0)


def test_fetched_games_land_and_ingest_like_the_feed(spark, small_dir, fresh_store):
    from rinkframe.sources import games as game_store
    from rinkframe.sources.feeds import read_game_feed
    from rinkframe.sources.fetch import as_game_feed, land_fetches

    current = game_store.current_games(read_game_feed(spark, small_dir))
    chosen = current.orderBy("game_id").limit(12).select("game_id", "body").collect()
    recorded = {r["game_id"]: r["body"] for r in chosen}
    probe = max(recorded) + 1_000

    def stand_in(key):
        # made up for the test: answers with the feed's stored documents, else unknown
        return (200, recorded[key]) if key in recorded else (404, None)

    keys = spark.createDataFrame([(k,) for k in [*recorded, probe]], "game_id bigint")
    landed_dir = fresh_store + "/landed"
    landed = land_fetches(as_game_feed(fetch_documents(keys, "game_id", stand_in, partitions=2)), landed_dir)
    rows = landed.collect()
    assert len(rows) == len(recorded) + 1
    for r in rows:
        assert r["season"] == r["game_id"] // 10**7
        assert r["file_name"] == f"season_{r['season']}_{r['game_id']}.json"
    ingested = game_store.ingest_game_documents(spark, landed, fresh_store + "/store")
    got = sorted((r["game_id"], r["n_plays"]) for r in ingested.collect())
    want = sorted(
        (r["game_id"], r["n_plays"])
        for r in current.where(F.col("game_id").isin(list(recorded))).collect()
    )
    assert got == want
    again = land_fetches(as_game_feed(fetch_documents(keys, "game_id", stand_in, partitions=2)), landed_dir)
    assert again.count() == 2 * len(rows)


def test_fetched_profiles_build_the_same_players(spark, small_dir, fresh_store):
    from rinkframe.sources import players as player_store
    from rinkframe.sources.feeds import read_player_feed
    from rinkframe.sources.fetch import as_player_feed, land_fetches

    latest = player_store.latest_valid_fetches(read_player_feed(spark, small_dir))
    recorded = {r["player_id"]: r["body"] for r in latest.select("player_id", "body").collect()}

    def stand_in(key):
        # made up for the test: answers with the feed's newest valid profiles
        return (200, recorded[key]) if key in recorded else (404, None)

    keys = spark.createDataFrame([(k,) for k in recorded], "player_id bigint")
    landed = land_fetches(
        as_player_feed(fetch_documents(keys, "player_id", stand_in, partitions=3)), fresh_store + "/players_feed"
    )
    rebuilt = player_store.build_player_dimension(landed)
    original = player_store.build_player_dimension(read_player_feed(spark, small_dir))
    columns = [c for c in original.columns if c != "fetched_at"]
    assert sorted(rebuilt.select(columns).collect()) == sorted(original.select(columns).collect())
