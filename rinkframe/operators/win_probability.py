"""The home team's chance of winning after every play, learned from earlier seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkframe import schemas
from rinkframe.functions.columns import clock_seconds
from rinkframe.functions.joins import bounded_broadcast
from rinkframe.operators.plays import explode_plays
from rinkframe.session import checkpoint_dir

SLICE_SECONDS = 300
# A slice of a period counts for as much as the whole period once it has so many plays to learn from.
PERIOD_PLAYS = 500
MAX_BROADCAST_STATES = 1_000_000


def game_states(games: DataFrame) -> DataFrame:
    """Every play with what is known of the game by then, and who won it in the end."""
    doc = F.from_json("body", schemas.GAME_RESULT)
    home, away = doc["homeTeam"]["score"], doc["awayTeam"]["score"]
    won = F.when((F.col("game_state") == "OFF") & (home != away), home > away)
    plays = explode_plays(games.withColumn("home_won", won), ["home_won"])
    goal = F.col("event_type") == "goal"
    order = Window.partitionBy("game_id").orderBy("play_idx")
    lead = F.count_if(goal & (F.col("owner_team_id") == F.col("home_team_id"))).over(order) - F.count_if(
        goal & (F.col("owner_team_id") == F.col("away_team_id"))
    ).over(order)
    return plays.select(
        "game_id", "play_idx", "season", "home_won", F.coalesce("period", F.lit(0)).alias("period"), lead.alias("lead"),
        F.coalesce(F.floor(clock_seconds("time_in_period") / SLICE_SECONDS), F.lit(-1)).alias("slice"),
    )


def game_win_probability(games: DataFrame, holdout_season: int = 2023) -> DataFrame:
    """Every play with the home team's chance to win; seasons from `holdout_season` on teach nothing.

    The chance is the share of home wins among earlier plays in the same slice of
    the period with the same lead, drawn towards that of the whole period where
    plays are few. What is learned has one row per state, whatever the number of
    plays. Without both home wins and losses to learn from, the chance is NULL.
    """
    checkpoint_dir(games.sparkSession)
    states = game_states(games).checkpoint(eager=True)
    learned = states.where((F.col("season") < holdout_season) & F.col("home_won").isNotNull())
    counts = lambda *keys: learned.groupBy(*keys).agg(F.count("*").alias("plays"), F.count_if("home_won").alias("wins"))
    plays, wins = counts().first()
    share = F.lit(wins / plays if 0 < wins < plays else None).cast("double")
    periods = counts("period", "lead").select("period", "lead", ((F.col("wins") + share) / (F.col("plays") + 1)).alias("period_chance"))
    slices = counts("period", "lead", "slice")
    known = states.join(bounded_broadcast(periods, MAX_BROADCAST_STATES), ["period", "lead"], "left").join(
        bounded_broadcast(slices, MAX_BROADCAST_STATES), ["period", "lead", "slice"], "left"
    )
    chance = F.coalesce("period_chance", share)
    return known.select(
        "game_id", "play_idx", "season", (F.col("season") >= holdout_season).alias("is_holdout"), "home_won",
        ((F.coalesce("wins", F.lit(0)) + PERIOD_PLAYS * chance) / (F.coalesce("plays", F.lit(0)) + PERIOD_PLAYS)).alias("home_win_probability"),
    )
