"""Expected goals: laws that hold for any fitted model."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rinkframe.operators.expected_goals import expected_goals
from rinkframe.plans import jobs


@pytest.fixture(scope="module")
def shots(spark, small_dir):
    return jobs.build_shot_table(spark, small_dir).checkpoint()


def _chances(scored):
    return {(r["game_id"], r["play_idx"]): r["expected_goals"] for r in scored.collect()}


def test_chances_add_up_to_the_goals_learned_from(shots):
    scored = expected_goals(shots, 2021).collect()
    assert len(scored) == shots.count() and all(0 < r["expected_goals"] < 1 for r in scored)
    learned = [r for r in scored if not r["is_holdout"]]
    assert 0 < len(learned) < len(scored)
    assert sum(r["expected_goals"] for r in learned) == pytest.approx(sum(r["is_goal"] for r in learned), rel=0.02)


def test_outcomes_of_held_out_shots_do_not_matter(shots):
    turned = F.when(F.col("event_type") == "goal", "shot-on-goal").otherwise("goal")
    changed = shots.withColumn("event_type", F.when(F.col("season") >= 2021, turned).otherwise(F.col("event_type")))
    assert _chances(expected_goals(changed, 2021)) == pytest.approx(_chances(expected_goals(shots, 2021)))


def test_nothing_to_learn_from_gives_null(shots):
    no_goals = shots.where("event_type != 'goal'")
    for scored in (expected_goals(shots, 2016), expected_goals(no_goals, 2023), expected_goals(shots.limit(0))):
        assert {r["expected_goals"] for r in scored.collect()} <= {None}
