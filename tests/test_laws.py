"""Jobs without reference SQL, checked against brute-force versions and laws."""

from __future__ import annotations

import csv
import io
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rinkframe import schemas
from rinkframe.operators import plays as play_ops
from rinkframe.operators import spatial
from rinkframe.plans import jobs
from rinkframe.sources.archive import HEADER_LINE


@pytest.fixture(scope="module")
def folder(small_dir):
    return small_dir


def test_smoothing_weights_and_impulse(spark):
    weights = spatial.gaussian_weights()
    assert len(weights) == 13
    assert weights[6:] == pytest.approx(
        [0.265964257, 0.212967529, 0.109341175, 0.035994348, 0.007597402, 0.001028197, 0.000089221], abs=1e-9
    )
    cells = [(2016, "T", i, j, 1.0 if (i, j) in {(21, 25), (0, 0)} else 0.0) for i in range(42) for j in range(50)]
    grid = spark.createDataFrame(cells, "season int, team string, lat_bin int, depth_bin int, excess double")
    out = {(r["lat_bin"], r["depth_bin"]): r["smoothed"] for r in spatial.smooth_shot_rate(grid).collect()}
    assert len(out) == 2100
    assert sum(out.values()) == pytest.approx(2.0, abs=1e-12)
    corner = 0.229376
    middle = 0.070737
    assert out[(21, 25)] == pytest.approx(middle + 0.0, abs=1e-6)
    assert out[(0, 0)] == pytest.approx(corner, abs=1e-6)


def _numpy_smooth(grid: np.ndarray, weights) -> np.ndarray:
    radius = (len(weights) - 1) // 2
    w = np.asarray(weights)
    out = grid.copy()
    for axis in (0, 1):
        padded = np.pad(out, [(radius, radius) if a == axis else (0, 0) for a in (0, 1)], mode="symmetric")
        n = out.shape[axis]
        acc = np.zeros_like(out)
        for k in range(-radius, radius + 1):
            sl = [slice(None), slice(None)]
            sl[axis] = slice(radius + k, radius + k + n)
            acc += w[k + radius] * padded[tuple(sl)]
        out = acc
    return out


def test_team_shot_map_against_numpy(spark, folder):
    maps = jobs.team_shot_map(spark, folder)
    pdf = maps.toPandas()
    assert len(pdf) == 2100 * jobs.season_teams(spark, folder).count()
    weights = spatial.gaussian_weights()
    for (season, team), g in list(pdf.groupby(["season", "team"]))[:5]:
        excess = np.zeros((42, 50))
        excess[g.lat_bin, g.depth_bin] = g.excess
        want = _numpy_smooth(excess, weights)
        got = np.zeros((42, 50))
        got[g.lat_bin, g.depth_bin] = g.smoothed
        assert np.allclose(got, want, atol=1e-12)
        assert got.sum() == pytest.approx(excess.sum(), abs=1e-9)
        m = np.abs(want).max()
        norm = np.zeros((42, 50))
        norm[g.lat_bin, g.depth_bin] = g.normalized
        assert np.allclose(norm, want / m, atol=1e-9)
        assert norm.min() >= -1 - 1e-12 and norm.max() <= 1 + 1e-12
        bands = np.maximum(np.ceil((want / m + 1) * 4.5) - 1, 0)
        got_bands = np.zeros((42, 50))
        got_bands[g.lat_bin, g.depth_bin] = g.band
        edge = np.isclose(((want / m + 1) * 4.5) % 1, 0, atol=1e-9)
        assert (got_bands[~edge] == bands[~edge]).all()


def test_distance_bins_add_up_to_located_shots(spark, folder):
    bins = jobs.goal_rate_by_distance_bin(spark, folder).groupBy("season").agg(F.sum("shots").alias("n"))
    shots = jobs.with_distance(spark, folder).where(F.col("distance") < 105)
    per_season = (
        jobs.build_shot_table(spark, folder).join(shots, ["game_id", "play_idx"]).groupBy("season").count()
    )
    assert {r["season"]: r["n"] for r in bins.collect()} == {r["season"]: r["count"] for r in per_season.collect()}


def test_goal_rate_matrix_matches_long_form(spark, folder):
    long_rows = jobs.goal_rate_by_type_distance(spark, folder).collect()
    matrix = {(r["season"], r["shot_type"]): r for r in jobs.goal_rate_matrix(spark, folder).collect()}
    assert set(matrix) == {(r["season"], r["shot_type"]) for r in long_rows}
    for r in long_rows:
        assert matrix[(r["season"], r["shot_type"])][f"bin_{r['bin_lo']}"] == r["goal_rate"]
    filled = {(r["season"], r["shot_type"], r["bin_lo"]) for r in long_rows}
    for (season, shot_type), row in matrix.items():
        for b in range(0, 95, 5):
            if (season, shot_type, b) not in filled:
                assert row[f"bin_{b}"] == 0.0


def test_quantiles_within_rank_error(spark, folder):
    got = {(r["season"], r["shot_type"]): r for r in jobs.shot_distance_quantiles(spark, folder).collect()}
    dist = (
        jobs.build_shot_table(spark, folder)
        .join(jobs.with_distance(spark, folder), ["game_id", "play_idx"])
        .where(F.col("shot_type").isNotNull() & F.col("distance").isNotNull())
        .select("season", "shot_type", "distance")
        .toPandas()
    )
    for (season, shot_type), g in dist.groupby(["season", "shot_type"]):
        values = np.sort(g.distance.to_numpy())
        n = len(values)
        row = got[(season, shot_type)]
        assert row["shots"] == n
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"])):
            assert v in set(values)
            below = int((values < v).sum())
            at_most = int((values <= v).sum())
            assert below <= (q + 0.01) * n and at_most >= (q - 0.01) * n


def _brute_counter_attacks(plays, window=5):
    out = {}
    for (_, _), g in plays.sort_values("play_idx").groupby(["game_id", "period"], dropna=False):
        last = None
        for r in g.itertuples():
            if r.event_type in ("takeaway", "giveaway"):
                last = r
            elif r.event_type in ("goal", "shot-on-goal"):
                secs = _secs(r.time_in_period)
                if last is None:
                    out[(r.game_id, r.play_idx)] = (None, None, False)
                    continue
                t_secs = _secs(last.time_in_period)
                since = None if secs is None or t_secs is None else secs - t_secs
                owner = r.owner_team_id
                regain = (last.event_type == "takeaway" and last.owner_team_id == owner) or (
                    last.event_type == "giveaway" and last.owner_team_id is not None
                    and owner is not None and last.owner_team_id != owner
                )
                out[(r.game_id, r.play_idx)] = (
                    last.play_idx, since, bool(regain and since is not None and 0 <= since <= window)
                )
    return out


def _secs(text):
    if text is None or not re.fullmatch(r"[0-9]+:[0-9]+", text):
        return None
    mm, ss = text.split(":")
    return int(mm) * 60 + int(ss)


def test_counter_attack_against_brute_force(spark, folder):
    plays = jobs.explode_plays(spark, folder).select(
        "game_id", "period", "play_idx", "event_type", "owner_team_id", "time_in_period"
    ).toPandas().astype(object).where(lambda d: d.notna(), None)
    want = _brute_counter_attacks(plays)
    got = {
        (r["game_id"], r["play_idx"]): (r["turnover_play_idx"], r["seconds_since_turnover"], r["is_counter_attack"])
        for r in jobs.with_counter_attack(spark, folder).collect()
    }
    assert got == want
    assert any(v[2] for v in got.values())


def _legacy_brute(lines):
    files = {}
    for r in lines:
        files.setdefault(r["file_name"], {})[r["line_no"]] = r["line"]
    out = {}
    for name, by_no in files.items():
        if by_no.get(1) != HEADER_LINE:
            continue
        for no, line in by_no.items():
            if no == 1:
                continue
            fields = next(csv.reader(io.StringIO(line)))
            coords = fields[7].strip()
            m = re.fullmatch(r"\(([+-]?\d+(?:\.\d*)?), ?([+-]?\d+(?:\.\d*)?)\)", coords)
            x, y = (float(m.group(1)), float(m.group(2))) if m else (None, None)
            out[(name, no)] = (int(fields[0]), fields[5] or None, x, y, fields[8] or None, fields[11] == "True")
    return out


def test_migrate_legacy_against_python_csv(spark, folder):
    lines = spark.read.parquet(f"{folder}/legacy_shot_lines.parquet").collect()
    want = _legacy_brute(lines)
    got = {
        (r["file_name"], r["line_no"]): (r["game_id"], r["team"], r["x"], r["y"], r["shooter_name"], r["empty_net"])
        for r in jobs.migrate_legacy_shot_csv(spark, folder).collect()
    }
    assert got == want


def test_union_keeps_every_row(spark, folder):
    union = jobs.union_shots(spark, folder)
    feed = jobs.build_shot_table(spark, folder).count()
    archive = jobs.migrate_legacy_shot_csv(spark, folder).count()
    assert union.count() == feed + archive
    counts = {r["source"]: r["count"] for r in union.groupBy("source").count().collect()}
    assert counts == {"feed": feed, "archive": archive}
    archived = union.where(F.col("source") == "archive").first()
    assert archived["season"] == int(str(archived["game_id"])[:4]) and archived["play_idx"] is None


def test_all_eras_bins_cover_both_sources(spark, folder):
    rows = jobs.goal_rate_by_distance_bin_all_eras(spark, folder).collect()
    seasons = {r["season"] for r in rows}
    assert {2016, 2017} <= seasons and any(s < 2016 for s in seasons)
    assert all(len([r for r in rows if r["season"] == s]) == 21 for s in seasons)


def test_browse_event_is_one_index_row(spark, folder):
    index = jobs.index_events(spark, folder).where(
        (F.col("season") == 2016) & (F.col("game_type") == "02") & (F.col("game_idx") == 1) & (F.col("play_idx") == 5)
    ).collect()
    row = jobs.browse_event(spark, folder, 2016, "02", 1, 5).collect()
    assert len(row) == 1 == len(index)
    assert row[0]["event_id"] == index[0]["event_id"]
    assert jobs.browse_event(spark, folder, 2016, "02", 10_000, 0).count() == 0


def test_game_positions_across_blocks(spark):
    games = spark.createDataFrame(
        [(2016, "02", 20160200000 + n) for n in (1, 2, 5, 999, 1000, 1001, 2500, 7)],
        "season int, game_type string, game_id bigint",
    )
    got = {r["game_id"]: r["game_idx"] for r in play_ops.game_positions(games, block_size=1000).collect()}
    ordered = sorted(got)
    assert [got[g] for g in ordered] == list(range(len(ordered)))


def test_first_shots_are_the_smallest_keys(spark, folder):
    shots = jobs.build_shot_table(spark, folder).select("season", "game_id", "play_idx").collect()
    want = {}
    for r in sorted(shots, key=lambda r: (r["season"], r["game_id"], r["play_idx"])):
        want.setdefault(r["season"], [])
        if len(want[r["season"]]) < 10:
            want[r["season"]].append((r["game_id"], r["play_idx"]))
    got = {}
    for r in sorted(jobs.first_shots(spark, folder).collect(), key=lambda r: (r["season"], r["rank"])):
        got.setdefault(r["season"], []).append((r["game_id"], r["play_idx"]))
    assert got == want


def test_shot_csv_round_trip(spark, folder):
    rows = jobs.export_shot_csv(spark, folder)
    store = jobs.FeedContext(spark, folder).store
    written = spark.read.option("header", True).schema(
        ", ".join(f"`{h}` string" for h in schemas.SHOT_CSV_HEADER)
    ).csv(f"{store}/shot_csv")
    assert written.count() == rows.count()
    files = spark.read.text(f"{store}/shot_csv").where(F.col("value").startswith("ID,"))
    assert files.count() == rows.select("file_name").distinct().count()
    assert files.first()["value"] == HEADER_LINE
