"""Shot maps: where each team shoots from, per game, against the league.

Shots are folded onto one attacking half-rink and counted in 2-foot cells of
a dense 42 x 50 grid. A team's rate is its count per cell over its own games,
the league's is the count over twice the games (two teams per game). The
excess map is smoothed with a separable Gaussian and scaled into [-1, 1].

Grids are long tables (season, team, lat_bin, depth_bin, value). Their size
is fixed by the number of seasons and teams, never by the number of shots.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkframe.operators.scoring import dense_bins

SHOOTOUT_PERIOD = 5
REGULAR_SEASON = "02"

# Grid geometry in feet: lateral edges start at -42.5, depth edges at 0.
CELL = 2
LAT_LO, LAT_EDGE_HI = -42.5, 42.5
DEPTH_LO, DEPTH_EDGE_HI = 0.0, 100.0
SIGMA = 1.5
BANDS = 9


def grid_shape(cell: float = CELL) -> tuple[int, int]:
    """Number of lateral and depth bins for a cell size (42 x 50 for 2 feet)."""
    n_lat = math.ceil((LAT_EDGE_HI + 1 - LAT_LO) / cell) - 1
    n_depth = math.ceil((DEPTH_EDGE_HI + 1 - DEPTH_LO) / cell) - 1
    return n_lat, n_depth


def attacking_half_shots(shots: DataFrame, mirror_y: bool = False, extra: list[str] | tuple = ()) -> DataFrame:
    """Located shots taken in the attacking half, folded onto one half-rink.

    Direction is assumed from period and side: in periods 1 and 3 home shoots
    at x <= 0 and away at x >= 0, reversed in periods 2 and 4; shootout
    (period 5) and NULL periods are dropped, later periods kept whole.
    `lateral` is y (mirrored only on request) and `depth` is |x|. Columns
    named in `extra` are carried along.
    """
    x, period, home = F.col("x"), F.col("period"), F.col("is_home")
    odd = period.isin(1, 3)
    even = period.isin(2, 4)
    keep = (
        F.when(odd, F.when(home, x <= 0).otherwise(x >= 0))
        .when(even, F.when(home, x >= 0).otherwise(x <= 0))
        .otherwise(F.lit(True))
    )
    lateral = F.when(x < 0, -F.col("y")).otherwise(F.col("y")) if mirror_y else F.col("y")
    return shots.where(
        x.isNotNull()
        & F.col("y").isNotNull()
        & period.isNotNull()
        & (period != SHOOTOUT_PERIOD)
        & keep
    ).select(
        "game_id", "play_idx", "season", "game_type", "team", "is_home", "period", "event_type",
        *extra,
        lateral.cast("double").alias("lateral"),
        F.abs(x).cast("double").alias("depth"),
    )


def _cells(half: DataFrame, cell: float = CELL) -> DataFrame:
    """Cell indices of points inside the grid; the last bin is closed on both sides."""
    n_lat, n_depth = grid_shape(cell)
    lat_hi = LAT_LO + n_lat * cell
    depth_hi = DEPTH_LO + n_depth * cell
    lat, depth = F.col("lateral"), F.col("depth")
    inside = (lat >= LAT_LO) & (lat <= lat_hi) & (depth >= DEPTH_LO) & (depth <= depth_hi)
    return half.where(inside).select(
        "*",
        F.least(F.floor((lat - LAT_LO) / cell), F.lit(n_lat - 1)).cast("int").alias("lat_bin"),
        F.least(F.floor((depth - DEPTH_LO) / cell), F.lit(n_depth - 1)).cast("int").alias("depth_bin"),
    )


def _dense_grid(keys: DataFrame, key_cols: list[str], cell: float = CELL) -> DataFrame:
    n_lat, n_depth = grid_shape(cell)
    lat = dense_bins(keys, key_cols, 0, n_lat - 1, 1, "lat_bin")
    return dense_bins(lat, key_cols + ["lat_bin"], 0, n_depth - 1, 1, "depth_bin")


def regular_season(half: DataFrame) -> DataFrame:
    return half.where(F.col("game_type") == REGULAR_SEASON)


def shot_grid(half: DataFrame, cell: float = CELL, by: list[str] | tuple = ()) -> DataFrame:
    """Dense histogram of regular-season half-rink shots per season; empty cells are 0.

    `by` adds grouping columns (such as strength): every present combination
    gets its own dense grid.
    """
    regular = regular_season(half)
    keys = ["season", *by]
    counts = _cells(regular, cell).groupBy(*keys, "lat_bin", "depth_bin").agg(
        F.count(F.lit(1)).alias("shots")
    )
    grid = _dense_grid(regular.select(*keys).distinct(), keys, cell)
    return grid.join(counts, [*keys, "lat_bin", "depth_bin"], "left").select(
        *keys, "lat_bin", "depth_bin", F.coalesce("shots", F.lit(0)).cast("bigint").alias("shots")
    )


def season_teams(half: DataFrame) -> DataFrame:
    """Teams (by exact name) with a regular-season half-rink shot, per season."""
    return regular_season(half).select("season", "team").distinct()


def league_shot_rate(half: DataFrame, cell: float = CELL) -> DataFrame:
    """Shots per team per game in each cell: count / (2 x distinct games of the season).

    Games are counted after the half-rink filter and before the cell range
    check, as the distinct game ids of the regular-season input.
    """
    regular = regular_season(half)
    games = regular.groupBy("season").agg(F.countDistinct("game_id").alias("_games"))
    return shot_grid(half, cell).join(games, "season").select(
        "season", "lat_bin", "depth_bin",
        (F.col("shots") / (2.0 * F.col("_games"))).alias("rate"),
    )


def team_shot_rate(half: DataFrame, cell: float = CELL) -> DataFrame:
    """Each team's shots per game of its own in each cell, dense per (season, team)."""
    regular = regular_season(half)
    games = regular.groupBy("season", "team").agg(F.countDistinct("game_id").alias("_games"))
    counts = _cells(regular, cell).groupBy("season", "team", "lat_bin", "depth_bin").agg(
        F.count(F.lit(1)).alias("_shots")
    )
    grid = _dense_grid(games.select("season", "team"), ["season", "team"], cell)
    return (
        grid.join(counts, ["season", "team", "lat_bin", "depth_bin"], "left")
        .join(games, ["season", "team"])
        .select(
            "season", "team", "lat_bin", "depth_bin",
            (F.coalesce("_shots", F.lit(0)) / F.col("_games").cast("double")).alias("rate"),
        )
    )


def excess_shot_rate(team_rate: DataFrame, league_rate: DataFrame, method: str = "absolute") -> DataFrame:
    """Team rate against the league rate of the same season and cell.

    'absolute' gives the difference in column `excess`; 'percentage' gives
    (team - league) / league x 100 in `excess_pct`, NULL where the league
    rate is 0. Any other method is an error.
    """
    if method not in ("absolute", "percentage"):
        raise ValueError(f"unknown method {method!r}: use 'absolute' or 'percentage'")
    league = league_rate.select("season", "lat_bin", "depth_bin", F.col("rate").alias("_league"))
    joined = team_rate.join(league, ["season", "lat_bin", "depth_bin"])
    diff = F.col("rate") - F.col("_league")
    if method == "absolute":
        value = diff.alias("excess")
    else:
        value = F.try_divide(diff, F.nullif(F.col("_league"), F.lit(0.0))) * 100.0
        value = value.alias("excess_pct")
    return joined.select("season", "team", "lat_bin", "depth_bin", value)


def gaussian_weights(sigma: float = SIGMA, truncate: float = 4.0) -> list[float]:
    """Normalised Gaussian weights for offsets -r..r, r = int(truncate * sigma + 0.5)."""
    radius = int(truncate * sigma + 0.5)
    raw = [math.exp(-(k * k) / (2.0 * sigma * sigma)) for k in range(-radius, radius + 1)]
    total = sum(raw)
    return [w / total for w in raw]


def reflect_index(t: int, n: int) -> int:
    """Reflect an index into 0..n-1: t < 0 maps to -t - 1, t >= n to 2n - 1 - t."""
    if t < 0:
        return -t - 1
    if t >= n:
        return 2 * n - 1 - t
    return t


def kernel_table(spark, n: int, weights: list[float]) -> DataFrame:
    """(source, target, weight) of a 1-D convolution with reflected borders.

    smoothed(i) = sum over k of w(k) * v(r(i + k)), so source r(i + k) feeds
    target i with weight w(k). Entries with the same (source, target) are
    summed. The table has at most n x len(weights) rows: its size depends on
    the grid geometry only, never on the data.
    """
    radius = (len(weights) - 1) // 2
    if radius >= n:
        raise ValueError("smoothing radius must be smaller than the grid size")
    entries: dict[tuple[int, int], float] = {}
    for target in range(n):
        for k, w in zip(range(-radius, radius + 1), weights):
            key = (reflect_index(target + k, n), target)
            entries[key] = entries.get(key, 0.0) + w
    rows = [(src, dst, w) for (src, dst), w in sorted(entries.items())]
    return spark.createDataFrame(rows, "src int, dst int, w double")


def _smooth_axis(grid: DataFrame, keys: list[str], axis: str, other: str, n: int, weights: list[float]) -> DataFrame:
    """Convolve every grid line along `axis`: a join with the kernel table and a sum.

    The kernel table is broadcast; its size is fixed by the grid geometry
    (n x 13 rows at most), so the join needs no shuffle of the grid.
    """
    kernel = F.broadcast(kernel_table(grid.sparkSession, n, weights))
    spread = grid.join(kernel, grid[axis] == kernel["src"])
    return spread.groupBy(*keys, other, F.col("dst").alias(axis)).agg(
        F.sum(F.col("v") * F.col("w")).alias("v")
    )


def smooth_shot_rate(excess: DataFrame, sigma: float = SIGMA, cell: float = CELL) -> DataFrame:
    """Gaussian smoothing of each (season, team) excess grid with reflected borders.

    Separable: one pass per axis, each a broadcast join with a fixed-size
    kernel table and a grouped sum per target cell. The work and the shuffle
    grow with the number of grids only.
    """
    n_lat, n_depth = grid_shape(cell)
    weights = gaussian_weights(sigma)
    keys = ["season", "team"]
    grid = excess.select(*keys, "lat_bin", "depth_bin", F.col("excess").alias("v"))
    along_depth = _smooth_axis(grid, keys, "depth_bin", "lat_bin", n_depth, weights)
    along_both = _smooth_axis(along_depth, keys, "lat_bin", "depth_bin", n_lat, weights)
    return along_both.select(
        *keys, F.col("lat_bin").cast("int"), F.col("depth_bin").cast("int"), F.col("v").alias("smoothed")
    )


def normalize_shot_rate(smoothed: DataFrame, bands: int = BANDS) -> DataFrame:
    """Normalised value and contour band of each smoothed cell (see `with_normalized`)."""
    return with_normalized(smoothed, bands).select(
        "season", "team", "lat_bin", "depth_bin", "normalized", "band"
    )


def with_normalized(smoothed: DataFrame, bands: int = BANDS) -> DataFrame:
    """Scale each grid by its largest absolute value into [-1, 1] and band it.

    Band b (0 .. bands-1) holds values in (edge b, edge b+1] of `bands + 1` even
    levels from -1 to 1, the lowest band closed on both sides. A grid whose
    values are all 0 gives NULL. The window holds one grid (2,100 cells).
    """
    w = Window.partitionBy("season", "team")
    m = F.max(F.abs("smoothed")).over(w)
    normalized = F.try_divide(F.col("smoothed"), F.nullif(m, F.lit(0.0)))
    half = bands / 2.0
    band = F.when(
        F.col("normalized").isNotNull(),
        F.greatest(F.ceil((F.col("normalized") + 1.0) * half) - 1, F.lit(0)),
    )
    return smoothed.withColumn("normalized", normalized).withColumn("band", band.cast("int"))


def team_shot_map(half: DataFrame, cell: float = CELL, sigma: float = SIGMA) -> DataFrame:
    """Every team's map: rates, excess, smoothed and normalised values per cell.

    Computed as one chain: team and league rates are joined once, the excess
    is smoothed and normalised, and the result is joined back to the rates by
    cell. The half-rink input is read several times; callers should pass it
    cut from its lineage (checkpointed) so the feed is parsed once.
    """
    keys = ["season", "team", "lat_bin", "depth_bin"]
    team = team_shot_rate(half, cell).withColumnRenamed("rate", "team_rate")
    league = league_shot_rate(half, cell).withColumnRenamed("rate", "league_rate")
    rates = team.join(league, ["season", "lat_bin", "depth_bin"]).withColumn(
        "excess", F.col("team_rate") - F.col("league_rate")
    )
    normalized = with_normalized(smooth_shot_rate(rates.select(*keys, "excess"), sigma, cell))
    return rates.join(normalized, keys).select(
        *keys, "team_rate", "league_rate", "excess", "smoothed", "normalized", "band"
    )
