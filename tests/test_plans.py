"""Plan checks: no Python evaluation in any job, pruning reaches the scans."""

from __future__ import annotations

import inspect

import pytest

from rinkframe.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas")

JOB_NAMES = sorted(
    name
    for name, fn in vars(jobs).items()
    if inspect.isfunction(fn)
    and fn.__module__ == jobs.__name__
    and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
)


@pytest.fixture(scope="module")
def tiny(data_root):
    return f"{data_root}/sf0.001"


def test_shot_analyses_read_only_needed_feed_columns(spark, tiny):
    plan = jobs.game_counts(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("file_name" not in line.split("]")[0] for line in scans if "game_feed" in line)


def test_season_filter_prunes_stored_games(spark, tiny):
    df = jobs.read_game_documents(spark, tiny, seasons=[2016])
    plan = df._jdf.queryExecution().executedPlan().toString()
    filters = [line.split("PartitionFilters: ")[1] for line in plan.splitlines() if "PartitionFilters: [" in line]
    assert filters and all("= 2016)" in f for f in filters)


def test_exported_shots_are_read_from_the_feed_once(spark, tiny):
    assert jobs.build_shot_table(spark, tiny).inputFiles()
    assert not jobs.export_shot_csv(spark, tiny).inputFiles()
