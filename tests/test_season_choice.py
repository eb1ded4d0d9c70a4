"""Choosing seasons leaves the rows of a full run that belong to them."""

from __future__ import annotations

import inspect
import math
import os

import pytest
from pyspark.sql import functions as F

from rinkframe.plans import jobs

# These report on the listed seasons together, so their rows differ from a full run by intent.
REPORTS = {"season_scoring_report", "refresh_season_outputs"}
JOBS = sorted(
    name for name, job in vars(jobs).items()
    if inspect.isfunction(job) and not name.startswith("_") and job.__module__ == jobs.__name__
    and "seasons" in inspect.signature(job).parameters and name not in REPORTS
)


def _rows(df):
    shown = lambda v: f"{v:.9g}" if isinstance(v, float) and math.isfinite(v) else repr(v)
    return sorted(tuple(map(shown, row)) for row in df.select(sorted(df.columns)).collect())


@pytest.mark.parametrize("name", JOBS)
def test_chosen_season_equals_its_part_of_a_full_run(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.001")
    full = getattr(jobs, name)(spark, folder)
    season = F.col("season") if "season" in full.columns else F.substring(F.col("game_id").cast("string"), 1, 4).cast("int")
    latest = full.agg(F.max(season)).first()[0] or 2022
    # Read before the second run, which rewrites the stored season.
    expected = _rows(full.where(season == latest))
    assert _rows(getattr(jobs, name)(spark, folder, seasons=[latest])) == expected
