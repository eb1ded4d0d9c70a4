"""The chance of every shot to become a goal, learned from earlier seasons."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import RFormula
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkframe.functions.columns import distance_to_nearer_net
from rinkframe.session import checkpoint_dir

# What is known of a shot before its outcome; text counts as a class of its own.
TRAITS = ["distance_class", "type_class", "strength_class", "net_empty", "in_shootout"]
BIN_FEET = 5


def _traits(shots: DataFrame) -> DataFrame:
    distance_bin = F.floor(distance_to_nearer_net("x", "y") / BIN_FEET).cast("string")
    shootout = (F.col("game_type") == "02") & (F.col("period") == 5)
    named = lambda prefix, value: F.concat(F.lit(prefix), F.coalesce(value, F.lit("unknown")))
    return shots.select(
        "game_id", "play_idx", "season",
        F.coalesce(F.col("event_type") == "goal", F.lit(False)).alias("is_goal"),
        named("bin ", distance_bin).alias("distance_class"),
        named("type ", F.col("shot_type")).alias("type_class"),
        named("strength ", F.col("strength")).alias("strength_class"),
        F.col("empty_net").cast("int").alias("net_empty"),
        F.coalesce(shootout, F.lit(False)).cast("int").alias("in_shootout"),
    )


def expected_goals(shots: DataFrame, holdout_season: int = 2023) -> DataFrame:
    """Every shot with its chance of becoming a goal; seasons from `holdout_season` on teach nothing.

    A logistic regression is fitted to counts of shots with equal traits, a
    table whose size depends on the traits and not on the number of shots. All
    shots are then scored where they are read. Without both goals and other
    shots to learn from, `expected_goals` is NULL.
    """
    known = _traits(shots)
    learned = known.where(F.col("season") < holdout_season).groupBy(*TRAITS, "is_goal").agg(F.count("*").alias("shots"))
    checkpoint_dir(shots.sparkSession)
    learned = learned.withColumn("goal", F.col("is_goal").cast("double")).checkpoint(eager=True)
    if learned.select("goal").distinct().count() < 2:
        chance = F.lit(None).cast("double")
        scored = known
    else:
        traits = RFormula(formula=f"goal ~ {' + '.join(TRAITS)}", handleInvalid="keep")
        regression = LogisticRegression(weightCol="shots", regParam=1e-4)
        scored = Pipeline(stages=[traits, regression]).fit(learned).transform(known)
        chance = vector_to_array("probability")[1]
    return scored.select(
        "game_id", "play_idx", "season", (F.col("season") >= holdout_season).alias("is_holdout"), "is_goal",
        chance.alias("expected_goals"),
    )
