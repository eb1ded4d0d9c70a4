"""Play sequences within a game period: rebounds, counter-attacks and possessions.

All look back from a play to an earlier one of the same game and period, in
array order. They are windows partitioned by (game, period), groups whose size
is bounded by the length of a period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkframe.functions.columns import clock_seconds
from rinkframe.operators.plays import SHOT_EVENTS

TURNOVERS = ("takeaway", "giveaway")
ATTEMPTS = ("goal", "shot-on-goal", "missed-shot", "blocked-shot")


def with_rebound(shots: DataFrame, window: int = 3) -> DataFrame:
    """Flag shots that follow a saved shot by the same team within `window` seconds.

    The prior shot is the previous shot of the same game and period by play
    position. Never NULL.
    """
    w = Window.partitionBy("game_id", "period").orderBy("play_idx")
    secs = clock_seconds("time_in_period")
    prior = shots.select(
        "*",
        secs.alias("_secs"),
        F.lag("play_idx").over(w).alias("prior_play_idx"),
        F.lag("event_type").over(w).alias("_prior_type"),
        F.lag("owner_team_id").over(w).alias("_prior_owner"),
        F.lag(secs).over(w).alias("_prior_secs"),
    )
    since = (F.col("_secs") - F.col("_prior_secs")).cast("int")
    rebound = (
        (F.col("_prior_type") == "shot-on-goal")
        & (F.col("owner_team_id") == F.col("_prior_owner"))
        & (since >= 0)
        & (since <= window)
    )
    return prior.select(
        *[c for c in shots.columns],
        F.col("prior_play_idx").cast("int").alias("prior_play_idx"),
        since.alias("seconds_since_prior"),
        F.coalesce(rebound, F.lit(False)).alias("is_rebound"),
    )


def with_counter_attack(plays: DataFrame, window: int = 5, turnovers: tuple[str, ...] = TURNOVERS) -> DataFrame:
    """Flag shots taken within `window` seconds after the shooting team regains the puck.

    The last turnover before a shot in the same game and period is found with
    a running `last(..., ignorenulls)` over plays in array order: an as-of
    lookup with no join. It is a regain when it is a takeaway by the shooting
    team, or a giveaway by a known other team.
    """
    takeaway, giveaway = turnovers
    relevant = plays.where(F.col("event_type").isin(*SHOT_EVENTS, *turnovers))
    secs = clock_seconds("time_in_period")
    is_turnover = F.col("event_type").isin(*turnovers)
    turnover = F.when(
        is_turnover,
        F.struct(
            F.col("play_idx").alias("idx"),
            F.col("event_type").alias("kind"),
            F.col("owner_team_id").alias("owner"),
            secs.alias("secs"),
        ),
    )
    before = (
        Window.partitionBy("game_id", "period")
        .orderBy("play_idx")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    looked = relevant.select(
        "game_id", "play_idx", "event_type", "owner_team_id", secs.alias("_secs"),
        F.last(turnover, ignorenulls=True).over(before).alias("_t"),
    ).where(F.col("event_type").isin(*SHOT_EVENTS))
    owner, t = F.col("owner_team_id"), F.col("_t")
    regain = ((t["kind"] == takeaway) & (t["owner"] == owner)) | (
        (t["kind"] == giveaway) & t["owner"].isNotNull() & owner.isNotNull() & (t["owner"] != owner)
    )
    since = (F.col("_secs") - t["secs"]).cast("int")
    counter = F.coalesce(regain & (since >= 0) & (since <= window), F.lit(False))
    return looked.select(
        "game_id",
        "play_idx",
        t["idx"].cast("int").alias("turnover_play_idx"),
        since.alias("seconds_since_turnover"),
        counter.alias("is_counter_attack"),
    )


def rebound_goal_rate(shots: DataFrame, window: int = 3) -> DataFrame:
    """Scoring rate of rebound and non-rebound shots per season."""
    flagged = with_rebound(shots, window)
    agg = flagged.groupBy("season", "is_rebound").agg(
        F.count(F.lit(1)).alias("shots"),
        F.count_if(F.col("event_type") == "goal").alias("goals"),
    )
    return agg.withColumn(
        "goal_rate", F.try_divide(F.col("goals").cast("double"), F.col("shots").cast("double"))
    )


def possession_chains(plays: DataFrame) -> DataFrame:
    """One row per possession: a longest run of plays in which one team has the puck.

    A faceoff starts a possession, a goal or giveaway ends one, and a stoppage
    parts two. Shootouts are left out. The possessions are numbered and summed up
    within the same groups, so plays are shuffled once.
    """
    in_play = F.col("owner_team_id").isNotNull() & F.col("event_type").isin("faceoff", *TURNOVERS, *ATTEMPTS)
    order = Window.partitionBy("game_id", "period").orderBy("play_idx")
    before = F.lag(F.struct("event_type", "owner_team_id", in_play.alias("in_play"))).over(order)
    goes_on = (
        before["in_play"] & (before["owner_team_id"] == F.col("owner_team_id"))
        & ~before["event_type"].isin("goal", "giveaway") & (F.col("event_type") != "faceoff")
    )
    numbered = (
        plays.where("period is not null and period_type is distinct from 'SO'")
        .where(in_play | (F.col("event_type") == "stoppage"))
        .select(
            "game_id", "period", "season", "play_idx", "event_type", "owner_team_id", in_play.alias("in_play"),
            clock_seconds("time_in_period").alias("clock"), F.coalesce(goes_on, F.lit(False)).alias("goes_on"),
        )
        .withColumn("number", F.count_if(~F.col("goes_on")).over(order))
        .where("in_play")
    )
    ends = F.struct("play_idx", "event_type", "clock")
    return (
        numbered.groupBy("game_id", "period", "number")
        .agg(
            F.min(ends).alias("first"), F.max(ends).alias("last"), F.first("season").alias("season"),
            F.first("owner_team_id").alias("team_id"), F.count("*").alias("plays"),
            F.count_if(F.col("event_type").isin(*ATTEMPTS)).alias("attempts"), F.count_if(F.col("event_type") == "goal").alias("goals"),
        )
        .select(
            "game_id", F.col("first.play_idx").alias("first_play_idx"), F.col("last.play_idx").alias("last_play_idx"),
            "season", "period", "team_id", F.col("first.event_type").alias("start_type"), F.col("last.event_type").alias("end_type"),
            "plays", "attempts", "goals", (F.col("last.clock") - F.col("first.clock")).alias("seconds"),
        )
    )
