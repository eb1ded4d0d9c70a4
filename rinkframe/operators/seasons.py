"""Season records: team standings and ratings, player statistics and rates by manpower."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkframe import schemas
from rinkframe.functions.columns import clock_seconds, strength_label
from rinkframe.operators.plays import SHOT_EVENTS

WIN_POINTS = 2
BEYOND_REGULATION = ("OT", "SO")


def team_results(games: DataFrame) -> DataFrame:
    """Final regular-season games from both sides: team, opponent and goals.

    Games without two teams or a winner are left out.
    """
    doc = F.from_json("body", schemas.GAME_RESULT)
    final = games.where("game_type = '02' and game_state = 'OFF'").select("season", "game_id", doc.alias("doc"))

    def side(own: str, other: str) -> Column:
        own, other = F.col(f"doc.{own}"), F.col(f"doc.{other}")
        return F.struct(
            own["id"].alias("team_id"), own["name"]["default"].alias("name"), other["id"].alias("opponent_id"),
            own["score"].alias("scored"), other["score"].alias("conceded"),
        )

    extended = F.coalesce(F.col("doc.gameOutcome.lastPeriodType").isin(*BEYOND_REGULATION), F.lit(False))
    return final.where(
        "doc.homeTeam.id is not null and doc.awayTeam.id is not null and doc.homeTeam.score != doc.awayTeam.score"
    ).select(
        "season", "game_id", extended.alias("extended"),
        F.explode(F.array(side("homeTeam", "awayTeam"), side("awayTeam", "homeTeam"))).alias("side"),
    ).select("season", "game_id", "extended", "side.*")


def season_standings(games: DataFrame) -> DataFrame:
    """Teams of each season ranked by points from final regular-season games.

    The side with the higher stated score wins. A win gives two points, a loss
    in overtime or a shootout one. Teams with equal points share a rank.
    """
    won = F.col("scored") > F.col("conceded")
    records = team_results(games).groupBy("season", "team_id").agg(
        F.max_by("name", "game_id").alias("team"),
        F.count("*").alias("games"),
        F.count_if(won).alias("wins"),
        F.count_if(~won & ~F.col("extended")).alias("losses"),
        F.count_if(~won & F.col("extended")).alias("overtime_losses"),
        F.sum("scored").alias("goals_for"),
        F.sum("conceded").alias("goals_against"),
    ).withColumn("points", WIN_POINTS * F.col("wins") + F.col("overtime_losses"))
    return records.select(
        "season", F.rank().over(Window.partitionBy("season").orderBy(F.desc("points"))).alias("rank"),
        "team_id", "team", "games", "wins", "losses", "overtime_losses", "points", "goals_for", "goals_against",
    )


def _solved(pairs: pd.DataFrame) -> pd.DataFrame:
    """Ratings of one season, from one row per team and opponent."""
    teams, place = np.unique(pairs["team_id"], return_inverse=True)
    opponent = np.searchsorted(teams, pairs["opponent_id"])
    met = np.zeros((teams.size, teams.size))
    np.add.at(met, (place, opponent), pairs["games"])
    games, margin = met.sum(axis=1), np.bincount(place, pairs["margin"])
    # rating * (games + 1) = margins + opponents' ratings, the one more being the imagined draw.
    rating = np.linalg.solve(np.diag(games + 1) - met, margin)
    return pd.DataFrame({
        "season": pairs["season"].iloc[0], "team_id": teams, "games": games.astype("int64"),
        "average_margin": margin / games, "schedule": met @ rating / games, "rating": rating,
    })


def team_ratings(games: DataFrame) -> DataFrame:
    """Each season's teams by strength, in goals better than an average team.

    A team's rating is the mean, over its games and one imagined draw with a
    team rated 0, of its margin plus the opponent's rating; `schedule` is the
    mean rating of those it really met. All ratings of a season depend on each
    other and are solved at once, from its games summed up by pair of teams.
    """
    pairs = team_results(games).groupBy("season", "team_id", "opponent_id").agg(
        F.count("*").alias("games"), F.sum(F.col("scored") - F.col("conceded")).alias("margin")
    )
    return pairs.groupBy("season").applyInPandas(
        _solved, "season int, team_id long, games long, average_margin double, schedule double, rating double"
    )


# What a play counts for: the statistic, the types of play and the field that names the player.
PLAYER_ROLES = (
    ("goals", ("goal",), "shooter"),
    ("shots", SHOT_EVENTS, "shooter"),
    ("assists", ("goal",), "assist1PlayerId"),
    ("assists", ("goal",), "assist2PlayerId"),
    ("hits", ("hit",), "hittingPlayerId"),
    ("blocks", ("blocked-shot",), "blockingPlayerId"),
    ("takeaways", ("takeaway",), "playerId"),
    ("giveaways", ("giveaway",), "playerId"),
    ("faceoffs_won", ("faceoff",), "winningPlayerId"),
    ("faceoffs_lost", ("faceoff",), "losingPlayerId"),
    ("penalty_minutes", ("penalty",), "committedByPlayerId"),
)


def player_season_stats(games: DataFrame, players: DataFrame) -> DataFrame:
    """Each player's counts from all kinds of plays, per season and game type.

    A play is turned into one small row for each player it names, and these are
    summed before they are shuffled. Names come from the player dimension.
    """
    plays = F.from_json("body", schemas.PLAY_ROLES)["plays"]
    details = F.col("play.details")
    shooter = F.coalesce(details["shootingPlayerId"], details["scoringPlayerId"])
    minutes = F.coalesce(details["duration"], F.lit(0))
    named = [
        F.struct(
            F.when(F.col("play.typeDescKey").isin(*types), shooter if field == "shooter" else details[field]).alias("player_id"),
            F.lit(stat).alias("stat"),
            (minutes if stat == "penalty_minutes" else F.lit(1)).alias("amount"),
        )
        for stat, types, field in PLAYER_ROLES
    ]
    roles = (
        games.select("season", "game_type", F.explode(plays).alias("play"))
        .select("season", "game_type", F.explode(F.filter(F.array(*named), lambda role: role["player_id"].isNotNull())).alias("role"))
        .select("season", "game_type", "role.*")
    )
    total = lambda stat: F.sum(F.when(F.col("stat") == stat, F.col("amount")).otherwise(0)).alias(stat)
    stats = roles.groupBy("season", "game_type", "player_id").agg(*map(total, dict.fromkeys(stat for stat, _, _ in PLAYER_ROLES)))
    return stats.join(players.select("player_id", "first_name", "last_name"), "player_id", "left").select(
        "season", "game_type", "player_id", "first_name", "last_name", "goals", "assists",
        (F.col("goals") + F.col("assists")).alias("points"), "shots", "hits", "blocks", "takeaways", "giveaways",
        "faceoffs_won", "faceoffs_lost", "penalty_minutes",
    )


def team_strength_rates(plays: DataFrame) -> DataFrame:
    """Each team's shots and goals per hour played in each manpower situation.

    A play's situation holds until the next play of its period, and that time
    counts for both teams. Shootouts are left out. The window holds one period.
    """
    order = Window.partitionBy("game_id", "period").orderBy("play_idx")
    clock = clock_seconds("time_in_period")
    span = F.when(F.col("period").isNotNull(), F.greatest(F.coalesce(F.lead(clock).over(order) - clock, F.lit(0)), F.lit(0)))
    timed = plays.where("period_type is distinct from 'SO'").withColumn("span", F.coalesce(span, F.lit(0)))
    nothing = F.lit(0)

    def share(team: str, seconds: Column, shot: Column, goal: Column) -> Column:
        return F.struct(F.col(team).alias("team_id"), seconds.alias("seconds"), shot.alias("shot"), goal.alias("goal"))

    is_shot = F.coalesce(F.col("event_type").isin(*SHOT_EVENTS), F.lit(False)).cast("int")
    is_goal = F.coalesce(F.col("event_type") == "goal", F.lit(False)).cast("int")
    shares = F.array(
        share("home_team_id", F.col("span"), nothing, nothing),
        share("away_team_id", F.col("span"), nothing, nothing),
        share("owner_team_id", nothing, is_shot, is_goal),
    )
    counted = F.filter(shares, lambda s: s["team_id"].isNotNull() & (s["seconds"] + s["shot"] > 0))
    per_hour = lambda count: F.try_divide(F.col(count) * 3600.0, F.col("seconds")).alias(f"{count}_per_hour")
    return (
        timed.select("season", "situation_code", "home_team_id", "away_team_id", F.explode(counted).alias("share"))
        .select("season", "share.*", strength_label("situation_code", "share.team_id", "home_team_id", "away_team_id").alias("strength"))
        .groupBy("season", "team_id", "strength")
        .agg(F.sum("seconds").alias("seconds"), F.sum("shot").alias("shots"), F.sum("goal").alias("goals"))
        .select("season", "team_id", "strength", "seconds", "shots", "goals", per_hour("shots"), per_hour("goals"))
    )
