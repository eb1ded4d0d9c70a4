"""Scoring analyses over the shot table: rates by type, distance, strength and player.

Each analysis is one grouped aggregation. Spark splits it into a map-side
partial aggregate and a final one, so a hot group (one shot type can hold a
large share of all shots) is combined before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkframe.operators.shots import with_distance
from rinkframe.sources.games import parse_games

BIN_WIDTH = 5


def _is_goal():
    return F.col("event_type") == "goal"


def _rate_columns(shots_name: str = "shots", goals_name: str = "goals") -> list:
    return [
        F.count(F.lit(1)).alias(shots_name),
        F.count_if(_is_goal()).alias(goals_name),
    ]


def _with_rate(df: DataFrame, num: str = "goals", den: str = "shots", name: str = "goal_rate") -> DataFrame:
    return df.withColumn(name, F.try_divide(F.col(num).cast("double"), F.col(den).cast("double")))


def shot_type_summary(shots: DataFrame) -> DataFrame:
    """Per season and non-NULL shot type: shots, goals, empty-net shots and goal rate."""
    agg = (
        shots.where(F.col("shot_type").isNotNull())
        .groupBy("season", "shot_type")
        .agg(*_rate_columns(), F.count_if(F.col("empty_net")).alias("empty_net_shots"))
    )
    return _with_rate(agg).select(
        "season", "shot_type", "shots", "goals", "empty_net_shots", "goal_rate"
    )


def rank_shot_types(summary: DataFrame) -> DataFrame:
    """Three separate ranks of shot types within a season, ties to the smaller type.

    The windows hold one season's shot types, a handful of rows each.
    """
    def rank_by(count_col: str):
        w = Window.partitionBy("season").orderBy(F.col(count_col).desc(), F.col("shot_type").asc())
        return F.row_number().over(w).cast("int")

    return summary.select(
        "season", "shot_type", "shots", "goals", "empty_net_shots",
        rank_by("shots").alias("shots_rank"),
        rank_by("goals").alias("goals_rank"),
        rank_by("empty_net_shots").alias("empty_net_rank"),
    )


def goal_rate_by_distance(shots: DataFrame) -> DataFrame:
    """Per season and exact distance: shots and the share that are goals."""
    agg = (
        with_distance(shots)
        .where(F.col("distance").isNotNull())
        .groupBy("season", "distance")
        .agg(*_rate_columns())
    )
    return _with_rate(agg)


def dense_bins(keys: DataFrame, key_cols: list[str], lo: int, hi: int, step: int, name: str = "bin_lo") -> DataFrame:
    """Every key row repeated for each bin lower edge lo, lo + step, ..., hi.

    An explode of a generated sequence: no join and no shuffle.
    """
    return keys.select(*key_cols, F.explode(F.sequence(F.lit(lo), F.lit(hi), F.lit(step))).alias(name))


def binned_rates(shots: DataFrame, lo: int = 0, hi: int = 100, width: int = BIN_WIDTH) -> DataFrame:
    """Shots, goals and rate per season in bins [b, b + width), empty bins kept.

    Input must carry `distance`. Every season with at least one row gets all
    bins from `lo` to `hi`; distances outside [lo, hi + width) and NULL fall in
    no bin.
    """
    in_range = F.col("distance").isNotNull() & (F.col("distance") >= lo) & (F.col("distance") < hi + width)
    counts = (
        shots.where(in_range)
        .withColumn("bin_lo", (F.floor(F.col("distance") / width) * width).cast("int"))
        .groupBy("season", "bin_lo")
        .agg(*_rate_columns())
    )
    seasons = shots.select("season").distinct()
    grid = dense_bins(seasons, ["season"], lo, hi, width)
    dense = grid.join(counts, ["season", "bin_lo"], "left").select(
        "season",
        "bin_lo",
        F.coalesce("shots", F.lit(0)).cast("bigint").alias("shots"),
        F.coalesce("goals", F.lit(0)).cast("bigint").alias("goals"),
    )
    return _with_rate(dense)


def goal_rate_by_distance_bin(shots: DataFrame) -> DataFrame:
    """How the chance of scoring changes with distance: 21 five-foot bins per season."""
    return binned_rates(with_distance(shots))


def goal_rate_by_type_distance(shots: DataFrame, width: int = BIN_WIDTH, top: int = 95) -> DataFrame:
    """Goal share per shot type in bins (b, b + width], for 0 < distance <= top."""
    d = F.col("distance")
    kept = with_distance(shots).where(
        F.col("shot_type").isNotNull() & d.isNotNull() & (d > 0) & (d <= top)
    )
    agg = (
        kept.withColumn("bin_lo", (F.ceil(d / width) * width - width).cast("int"))
        .groupBy("season", "shot_type", "bin_lo")
        .agg(*_rate_columns())
    )
    return _with_rate(agg)


def goal_rate_matrix(by_type_distance: DataFrame, width: int = BIN_WIDTH, top: int = 95) -> DataFrame:
    """Goal rate as a shot type by distance-bin matrix, always all bin columns.

    The pivot values are given explicitly, so the column set is stable and
    Spark needs no extra pass to discover them. Empty cells show 0.
    """
    values = list(range(0, top, width))
    wide = (
        by_type_distance.groupBy("season", "shot_type")
        .pivot("bin_lo", values)
        .agg(F.first("goal_rate"))
    )
    return wide.select(
        "season",
        "shot_type",
        *[F.coalesce(F.col(str(v)), F.lit(0.0)).cast("double").alias(f"bin_{v}") for v in values],
    )


def goal_rate_by_strength(shots: DataFrame) -> DataFrame:
    """Per season and manpower situation: shots, goals and rate."""
    return _with_rate(shots.groupBy("season", "strength").agg(*_rate_columns()))


def shooter_season_totals(shots: DataFrame, players: DataFrame) -> DataFrame:
    """Per season and shooter id: shots, goals, rate and the shooter's first name.

    Aggregate first, then attach names: the join sees one row per shooter and
    season instead of one per shot.
    """
    agg = (
        shots.where(F.col("shooter_id").isNotNull())
        .groupBy("season", "shooter_id")
        .agg(*_rate_columns())
    )
    names = players.select(F.col("player_id").alias("shooter_id"), F.col("first_name").alias("shooter_name"))
    return _with_rate(agg.join(names, "shooter_id", "left")).select(
        "season", "shooter_id", "shooter_name", "shots", "goals", "goal_rate"
    )


def scoring_leaders(totals: DataFrame, n: int = 10) -> DataFrame:
    """Top n shooters per season by goals, then shots, then the smaller id.

    Runs on the per-shooter totals, and the rank filter is planned with a
    map-side group limit, so only n rows per season and task are shuffled.
    """
    order = Window.partitionBy("season").orderBy(
        F.col("goals").desc(), F.col("shots").desc(), F.col("shooter_id").asc()
    )
    return (
        totals.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= n)
        .select("season", "rank", "shooter_id", "shooter_name", "goals", "shots", "goal_rate")
    )


def goalie_save_rates(shots: DataFrame, players: DataFrame) -> DataFrame:
    """Per season and goalie in net: shots faced, goals against and save rate."""
    agg = (
        shots.where(F.col("goalie_id").isNotNull())
        .groupBy("season", "goalie_id")
        .agg(*_rate_columns("shots_faced", "goals_against"))
    )
    names = players.select(F.col("player_id").alias("goalie_id"), F.col("first_name").alias("goalie_name"))
    return (
        agg.join(names, "goalie_id", "left")
        .withColumn(
            "save_rate",
            1.0 - F.try_divide(F.col("goals_against").cast("double"), F.col("shots_faced").cast("double")),
        )
        .select("season", "goalie_id", "goalie_name", "shots_faced", "goals_against", "save_rate")
    )


def team_season_shot_summary(games: DataFrame, shots: DataFrame) -> DataFrame:
    """Per season and team id: games played, shots and goals for and against.

    Shots are first reduced to counts per (game, owner), a map-side combined
    aggregate, so the joins with the two sides of each game see a few rows per
    game. Owners that are neither side match no side and count nowhere.
    """
    doc = F.col("doc")
    teams = parse_games(games).select(
        "game_id", "season",
        doc["homeTeam"]["id"].alias("home_id"),
        doc["awayTeam"]["id"].alias("away_id"),
    )
    sides = teams.select(
        "game_id", "season",
        F.explode(F.array(
            F.struct(F.col("home_id").alias("team_id"), F.col("away_id").alias("opponent_id")),
            F.struct(F.col("away_id").alias("team_id"), F.col("home_id").alias("opponent_id")),
        )).alias("s"),
    ).select("game_id", "season", "s.team_id", "s.opponent_id").where(F.col("team_id").isNotNull())
    owned = (
        shots.where(F.col("owner_team_id").isNotNull())
        .groupBy("game_id", "owner_team_id")
        .agg(*_rate_columns("n_shots", "n_goals"))
    )
    mine = owned.select(
        "game_id", F.col("owner_team_id").alias("team_id"),
        F.col("n_shots").alias("sf"), F.col("n_goals").alias("gf"),
    )
    theirs = owned.select(
        "game_id", F.col("owner_team_id").alias("opponent_id"),
        F.col("n_shots").alias("sa"), F.col("n_goals").alias("ga"),
    )
    per_game = sides.join(mine, ["game_id", "team_id"], "left").join(theirs, ["game_id", "opponent_id"], "left")
    return per_game.groupBy("season", "team_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.coalesce(F.sum("sf"), F.lit(0)).cast("bigint").alias("shots_for"),
        F.coalesce(F.sum("gf"), F.lit(0)).cast("bigint").alias("goals_for"),
        F.coalesce(F.sum("sa"), F.lit(0)).cast("bigint").alias("shots_against"),
        F.coalesce(F.sum("ga"), F.lit(0)).cast("bigint").alias("goals_against"),
    )


def shot_distance_quantiles(shots: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of distance per season and shot type.

    `percentile_approx` keeps a bounded sketch per group and merges sketches
    across partitions, so a dominant shot type never gathers its rows in one
    task. Accuracy 10,000 bounds the rank error at 1 / 10,000 of the group.
    """
    d = F.col("distance")
    kept = with_distance(shots).where(F.col("shot_type").isNotNull() & d.isNotNull())
    return kept.groupBy("season", "shot_type").agg(
        F.count(F.lit(1)).alias("shots"),
        F.percentile_approx(d, 0.5, accuracy).alias("p50"),
        F.percentile_approx(d, 0.9, accuracy).alias("p90"),
    )


def season_scoring_report(shots: DataFrame, seasons: Sequence[int]) -> DataFrame:
    """Rates by shot type, by distance and by both, with the change from the next lower listed season.

    `rate_change` is NULL where that season lacks the item or either rate.
    """
    listed = sorted({int(season) for season in seasons})
    charts = {
        "shot_type": (shot_type_summary(shots), F.col("shot_type")),
        "distance": (goal_rate_by_distance_bin(shots), F.col("bin_lo").cast("string")),
        "type_distance": (goal_rate_by_type_distance(shots), F.concat_ws(":", "shot_type", "bin_lo")),
    }
    rows = reduce(DataFrame.unionByName, [
        rates.select("season", F.lit(chart).alias("chart"), item.alias("item"), "shots", "goals", "goal_rate")
        for chart, (rates, item) in charts.items()
    ])
    # One row per season in each window.
    order = Window.partitionBy("chart", "item").orderBy("season")
    position = F.array_position(F.array(*map(F.lit, listed)), F.col("season"))
    follows = position - F.lag(position).over(order) == 1
    return rows.where(F.col("season").isin(listed)).withColumn(
        "rate_change", F.when(follows, F.col("goal_rate") - F.lag("goal_rate").over(order))
    )
