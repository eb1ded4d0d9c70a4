"""The hand-built game through the whole flow, against values worked out by hand."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from rinkframe import schemas
from rinkframe.operators import plays as play_ops
from rinkframe.operators import scoring, shots as shot_ops, spatial
from rinkframe.sources.games import current_games
from rinkframe.sources.players import build_player_dimension

from tests import golden


@pytest.fixture(scope="module")
def golden_shots(spark):
    feed = spark.createDataFrame([golden.feed_row(golden.game_document())], schemas.GAME_FEED)
    players = build_player_dimension(spark.createDataFrame(golden.player_rows(), schemas.PLAYER_FEED))
    games = current_games(feed)
    plays = play_ops.explode_plays(games)
    return shot_ops.build_shot_table(plays, players).cache()


def by_event(df, col):
    return {r["event_id"]: r[col] for r in df.select("event_id", col).collect()}


def test_only_shots_and_goals_are_kept(golden_shots):
    assert sorted(by_event(golden_shots, "event_type")) == list(range(1, 11))


def test_strength(golden_shots):
    assert by_event(golden_shots, "strength") == golden.EXPECTED_STRENGTH


def test_empty_net(golden_shots):
    flags = by_event(golden_shots, "empty_net")
    assert {e for e, v in flags.items() if v} == golden.EXPECTED_EMPTY_NET


def test_names_and_teams(golden_shots):
    rows = {r["event_id"]: r for r in golden_shots.collect()}
    assert rows[1]["team"] == "Alphas" and rows[1]["is_home"] and rows[1]["shooter_name"] == "Ann"
    assert rows[2]["team"] == "Betas" and not rows[2]["is_home"] and rows[2]["goalie_name"] == "Gil"
    assert rows[8]["goalie_id"] == 7 and rows[8]["goalie_name"] is None
    assert rows[7]["goalie_id"] is None


def test_distance(golden_shots):
    got = by_event(shot_ops.with_distance(golden_shots), "distance")
    for event, expected in golden.EXPECTED_DISTANCE.items():
        if expected is None:
            assert got[event] is None
        else:
            assert got[event] == pytest.approx(expected, abs=1e-6)


def test_shot_type_summary(golden_shots):
    rows = {r["shot_type"]: (r["shots"], r["goals"], r["empty_net_shots"])
            for r in scoring.shot_type_summary(golden_shots).collect()}
    assert rows == {"wrist": (4, 2, 1), "slap": (2, 0, 0), "backhand": (2, 1, 1), "snap": (1, 0, 0)}


def test_distance_bins(golden_shots):
    rows = scoring.goal_rate_by_distance_bin(golden_shots).collect()
    assert len(rows) == 21
    got = {r["bin_lo"]: (r["goals"], r["shots"]) for r in rows if r["shots"]}
    assert got == {0: (1, 1), 5: (0, 1), 10: (1, 2), 15: (0, 1), 40: (0, 1), 50: (1, 1), 55: (0, 1), 95: (0, 1)}
    assert all(r["goal_rate"] is None for r in rows if r["shots"] == 0)


def test_type_distance_bins(golden_shots):
    got = {(r["shot_type"], r["bin_lo"]): r["goal_rate"]
           for r in scoring.goal_rate_by_type_distance(golden_shots).collect()}
    assert got == {("wrist", 0): 0.0, ("wrist", 10): 0.0, ("wrist", 45): 1.0, ("slap", 55): 0.0,
                   ("snap", 40): 0.0, ("backhand", 5): 1.0}


def test_goal_rate_matrix_has_every_bin(golden_shots):
    matrix = scoring.goal_rate_matrix(scoring.goal_rate_by_type_distance(golden_shots))
    assert [c for c in matrix.columns if c.startswith("bin_")] == [f"bin_{b}" for b in range(0, 95, 5)]
    wrist = matrix.where(F.col("shot_type") == "wrist").first()
    assert wrist["bin_45"] == 1.0 and wrist["bin_0"] == 0.0 and wrist["bin_90"] == 0.0


def test_league_rate_and_excess(golden_shots):
    half = spatial.attacking_half_shots(golden_shots)
    league = {(r["lat_bin"], r["depth_bin"]): r["rate"] for r in spatial.league_shot_rate(half).collect()}
    assert len(league) == 2100
    assert {c for c, v in league.items() if v} == golden.HOME_CELLS | golden.AWAY_CELLS
    assert all(v == 0.5 for v in league.values() if v)
    team = spatial.team_shot_rate(half)
    excess = {(r["team"], r["lat_bin"], r["depth_bin"]): r["excess"]
              for r in spatial.excess_shot_rate(team, spatial.league_shot_rate(half)).collect()}
    for cell in golden.HOME_CELLS:
        assert excess[("Alphas", *cell)] == 0.5 and excess[("Betas", *cell)] == -0.5
    pct = {(r["team"], r["lat_bin"], r["depth_bin"]): r["excess_pct"]
           for r in spatial.excess_shot_rate(team, spatial.league_shot_rate(half), "percentage").collect()}
    cell = next(iter(golden.AWAY_CELLS))
    assert pct[("Betas", *cell)] == 100.0 and pct[("Alphas", *cell)] == -100.0
    assert pct[("Alphas", 10, 10)] is None


def test_unknown_method_is_an_error(golden_shots):
    half = spatial.attacking_half_shots(golden_shots)
    with pytest.raises(ValueError):
        spatial.excess_shot_rate(spatial.team_shot_rate(half), spatial.league_shot_rate(half), "ratio")


def test_attacking_half_drops_own_half_shootout_and_unlocated(golden_shots):
    kept = {r["play_idx"] for r in spatial.attacking_half_shots(golden_shots).collect()}
    # play_idx is event - 1 here; events 3 (own half), 8 (no location), 10 (period 5) drop out
    assert kept == {0, 1, 3, 4, 5, 6, 8}


def test_game_score_audit(spark):
    from rinkframe.operators.games import game_score_audit

    feed = spark.createDataFrame([golden.feed_row(golden.game_document())], schemas.GAME_FEED)
    row = game_score_audit(current_games(feed)).first()
    # home: goal 7 plus the shootout goal of event 10; away: goal 2
    assert (row["play_home_goals"], row["play_away_goals"]) == (2, 1)
    assert (row["play_home_sog"], row["play_away_sog"]) == (5, 4)
    assert row["consistent"] is False
    assert math.isclose(row["doc_home_score"], 3)


def test_empty_net_from_goalie_id(golden_shots):
    flags = {r["event_id"]: r["empty_net"]
             for r in shot_ops.with_empty_net(golden_shots, goalie_from="id").collect()}
    # event 8's goalie (7) has an id but no profile: not an empty net by id
    assert {e for e, v in flags.items() if v} == {7}
