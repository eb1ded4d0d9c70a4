"""Connected areas of the rink from which a team shoots more, or less, than the league."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

MIDDLE_BAND = 4
CELL_FEET = 2
ZONE_SCHEMA = (
    "season int, team string, zone_id int, kind string, cells long, lateral double, depth double, peak double, excess double"
)


def connected_cells(kinds: np.ndarray) -> np.ndarray:
    """For each cell the least cell number of its zone: cells of one kind joined by edges; -1 outside of zones (kind 0)."""
    numbers = np.where(kinds != 0, np.arange(kinds.size).reshape(kinds.shape), -1)
    beside = [((kinds[1:] == kinds[:-1]) & (kinds[1:] != 0), np.s_[1:], np.s_[:-1]),
              ((kinds[:, 1:] == kinds[:, :-1]) & (kinds[:, 1:] != 0), np.s_[:, 1:], np.s_[:, :-1])]
    while True:
        before = numbers.copy()
        for same, one, other in beside:
            least = np.minimum(numbers[one], numbers[other])
            numbers[one] = np.where(same, least, numbers[one])
            numbers[other] = np.where(same, np.minimum(least, numbers[other]), numbers[other])
        if (numbers == before).all():
            return numbers


def _zones(cells: pd.DataFrame) -> pd.DataFrame:
    """Zones of one team's map."""
    shape = cells["lat_bin"].max() + 1, cells["depth_bin"].max() + 1
    kinds = np.zeros(shape, dtype=int)
    kinds[cells["lat_bin"], cells["depth_bin"]] = np.sign(cells["band"].astype(float).fillna(MIDDLE_BAND) - MIDDLE_BAND)
    cells = cells.assign(number=connected_cells(kinds)[cells["lat_bin"], cells["depth_bin"]])
    rows = []
    for _, zone in cells[cells["number"] >= 0].groupby("number"):
        first = zone.sort_values(["lat_bin", "depth_bin"]).iloc[0]
        rows.append((
            first["season"], first["team"], first["lat_bin"] * 50 + first["depth_bin"], "hot" if first["band"] > MIDDLE_BAND else "cold",
            len(zone), (CELL_FEET * zone["lat_bin"] - 41.5).mean(), (CELL_FEET * zone["depth_bin"] + 1).mean(),
            zone["normalized"].loc[zone["normalized"].abs().idxmax()], zone["smoothed"].sum(),
        ))
    return pd.DataFrame(rows, columns=[field.split()[0] for field in ZONE_SCHEMA.split(", ")])


def shot_hot_zones(maps: DataFrame) -> DataFrame:
    """One row per zone of each team's map: its place, size, peak and extra shots per game.

    A cell is hot above the middle contour band and cold below it. A map has
    2,100 cells, so each is searched as one group.
    """
    columns = ["season", "team", "lat_bin", "depth_bin", "smoothed", "normalized", "band"]
    return maps.select(*columns).groupBy("season", "team").applyInPandas(_zones, ZONE_SCHEMA)
