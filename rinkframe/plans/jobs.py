"""Runnable jobs: each takes a session and the folder holding the raw feed tables.

A job reads `game_feed`, `player_feed` and `legacy_shot_lines` from that folder,
derives what it needs, writes the tables its purpose calls for under the
session's store, and returns its result as a DataFrame (not collected).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkframe.operators import games as game_ops
from rinkframe.operators import plays as play_ops
from rinkframe.operators import corrections, expected_goals as chances, fields, profiles, scoring, seasons as season_ops
from rinkframe.operators import sequences, shots as shot_ops, spatial, win_probability, zones
from rinkframe.plans.context import FeedContext
from rinkframe.sources import archive, manifest
from rinkframe.sources import games as game_store
from rinkframe.sources import players as player_store
from rinkframe.sources.storage import overwrite_partitions

ALL_SEASONS = tuple(range(2016, 2024))

# ------------------------------------------------------------------ ingest


def validate_game_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict per fetched game row; rows that are not valid go to quarantine.

    Bodies are parsed once: the verdicts are kept as a narrow checkpoint, and
    the quarantine picks its bodies up from the raw feed by key.
    """
    ctx = FeedContext(spark, source_dir)
    narrow = game_store.verdicts(ctx.game_feed)
    game_store.quarantine(spark, game_store.rows_not_valid(ctx.game_feed, narrow), f"{ctx.store}/feed_quarantine")
    return narrow


def ingest_game_documents(spark: SparkSession, source_dir: str, seasons: Sequence[int] | None = None) -> DataFrame:
    """Land the current version of every game, or of those of some seasons, in the games table and return it."""
    ctx = FeedContext(spark, source_dir, seasons=seasons)
    stored = game_store.ingest_game_documents(spark, ctx.game_feed, ctx.store)
    return ctx.in_seasons(stored).select(
        "game_id", "season", "game_type", "fetched_at", "game_state", "n_plays", "fetch_count", "body"
    )


def read_game_documents(
    spark: SparkSession, source_dir: str, seasons: Sequence[int] = ALL_SEASONS
) -> DataFrame:
    """Typed headers of the stored games of the listed seasons (ingesting first)."""
    ingest_game_documents(spark, source_dir, seasons)
    ctx = FeedContext(spark, source_dir)
    stored = game_store.read_stored_games(spark, ctx.store, seasons)
    return game_store.game_headers(stored)


def missing_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manifest games without a valid fetch yet: what the next ingest requests."""
    ctx = FeedContext(spark, source_dir)
    stored = ctx.validated.where(F.col("verdict") == game_store.VALID).select("game_id")
    return manifest.missing_games(manifest.game_manifest(spark), stored)


def build_player_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The players table from fetched profiles, written and returned."""
    ctx = FeedContext(spark, source_dir)
    return player_store.write_player_dimension(spark, ctx.player_feed, ctx.store)


def missing_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shooter and goalie ids cited by shots that the player dimension lacks."""
    ctx = FeedContext(spark, source_dir)
    cited = ctx.plays.where(F.col("event_type").isin(*play_ops.SHOT_EVENTS)).select(
        F.explode(
            F.array(
                F.struct(F.col("shooter_id").alias("player_id"), F.lit("shooter").alias("role")),
                F.struct(F.col("goalie_id").alias("player_id"), F.lit("goalie").alias("role")),
            )
        ).alias("c")
    ).select("c.player_id", "c.role").where(F.col("player_id").isNotNull())
    per_id = cited.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("citations"),
        F.count_if(F.col("role") == "shooter").alias("_as_shooter"),
        F.count_if(F.col("role") == "goalie").alias("_as_goalie"),
    )
    role = (
        F.when((F.col("_as_shooter") > 0) & (F.col("_as_goalie") > 0), F.lit("both"))
        .when(F.col("_as_shooter") > 0, F.lit("shooter"))
        .otherwise(F.lit("goalie"))
    )
    return per_id.join(ctx.players.select("player_id"), "player_id", "left_anti").select(
        "player_id", role.alias("role"), "citations"
    )


def feed_fetch_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fetch outcomes per season: requests, verdict counts, repeats and games stored.

    One pass over the feed: rows are counted per (season, game) with every
    verdict counter at once, and that small table (checkpointed, so both
    roll-ups read it without parsing again) is rolled up per season. A game
    counts as stored in the season of its latest valid fetch.
    """
    ctx = FeedContext(spark, source_dir)
    verdict = F.col("verdict")
    per_game = ctx.checkpointed(ctx.validated.groupBy("season", "game_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(verdict == game_store.VALID).alias("valid"),
        F.count_if(verdict == game_store.INVALID).alias("invalid"),
        F.count_if(verdict == game_store.NOT_FOUND).alias("not_found"),
        F.count_if(verdict == game_store.FAILED).alias("failed"),
        F.max(F.when(verdict == game_store.VALID, F.col("fetched_at"))).alias("_latest_valid"),
    ))
    stored = (
        per_game.where(F.col("_latest_valid").isNotNull())
        .groupBy("game_id")
        .agg(F.max_by("season", "_latest_valid").alias("season"))
        .groupBy("season")
        .agg(F.count(F.lit(1)).alias("stored_games"))
    )
    seasons = per_game.groupBy("season").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("fetches", "valid", "invalid", "not_found", "failed")],
        F.count(F.lit(1)).alias("distinct_games"),
        F.count_if(F.col("valid") >= 2).alias("refetched_games"),
    )
    return seasons.join(stored, "season", "left").select(
        "season", "fetches", "valid", "invalid", "not_found", "failed", "distinct_games",
        F.coalesce("stored_games", F.lit(0)).cast("bigint").alias("stored_games"),
        "refetched_games",
    )


def feed_field_profile(spark: SparkSession, source_dir: str, seasons: Sequence[int] | None = None) -> DataFrame:
    """Every field that game documents hold, with its types and how often it occurs each season."""
    return fields.feed_field_profile(FeedContext(spark, source_dir, seasons=seasons).games)


# ------------------------------------------------------------------- plays


def explode_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    """One flat row per play of every current game."""
    return FeedContext(spark, source_dir).plays.select(*play_ops.PLAY_COLUMNS)


def filter_shots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shots on goal and goals among all plays."""
    plays = FeedContext(spark, source_dir).plays
    return play_ops.filter_shots(plays).select(
        "season", "game_type", "game_id", "play_idx", "event_type", "period", "owner_team_id",
        "x", "y", "shot_type", "shooter_id", "goalie_id",
    )


def event_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Located plays of every type, for drawing on a rink."""
    return play_ops.event_locations(FeedContext(spark, source_dir).plays)


def play_type_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays and games per season, game type and event type."""
    return play_ops.play_type_counts(FeedContext(spark, source_dir).plays)


def team_penalty_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running penalty count of each team within a game, on every play."""
    return play_ops.team_penalty_counts(FeedContext(spark, source_dir).plays)


def index_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every play addressed by season, game type, game position and play position."""
    ctx = FeedContext(spark, source_dir)
    return play_ops.index_events(ctx.games, ctx.plays).select(
        "season", "game_type", "game_idx", "play_idx", "game_id", "n_plays", "event_id",
        "event_type", "period", "time_in_period",
    )


def browse_event(
    spark: SparkSession,
    source_dir: str,
    season: int = 2016,
    game_type: str = "02",
    game_idx: int = 0,
    play_idx: int = 0,
) -> DataFrame:
    """One play with its game header, by position, for an event browser."""
    ctx = FeedContext(spark, source_dir, seasons=[season])
    return game_ops.browse_event(ctx.games, ctx.plays, season, game_type, game_idx, play_idx)


def game_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date, teams, score, shots and stated flags of every current game."""
    return game_ops.game_summary(FeedContext(spark, source_dir).games)


def game_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games and plays per season and game type."""
    return game_ops.game_counts(FeedContext(spark, source_dir).games)


def game_score_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Final games' stated scores and shots against their plays."""
    return game_ops.game_score_audit(FeedContext(spark, source_dir).games)


# ------------------------------------------------------------------- shots


def build_shot_table(spark: SparkSession, source_dir: str, seasons: Sequence[int] | None = None) -> DataFrame:
    """The typed shot table of every current game, or of those of some seasons, written by (season, game type)."""
    ctx = FeedContext(spark, source_dir, seasons=seasons)
    players = player_store.write_player_dimension(spark, ctx.player_feed, ctx.store)
    shots = shot_ops.build_shot_table(ctx.plays, players)
    shot_ops.write_shots(spark, shots, ctx.games, ctx.store)
    return shot_ops.read_shots(spark, ctx.store, seasons)


def read_shots(
    spark: SparkSession, source_dir: str, seasons: Sequence[int] = tuple(range(2016, 2025))
) -> DataFrame:
    """Stored shots of the listed seasons (building the table first)."""
    build_shot_table(spark, source_dir, seasons)
    return shot_ops.read_shots(spark, FeedContext(spark, source_dir).store, seasons)


def with_team(spark: SparkSession, source_dir: str) -> DataFrame:
    """Home flag and team name of every shot."""
    plays = FeedContext(spark, source_dir).plays
    return shot_ops.with_team(play_ops.filter_shots(plays)).select(
        "game_id", "play_idx", "owner_team_id", "home_team_id", "away_team_id", "is_home", "team"
    )


def with_strength(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manpower situation of every shot."""
    plays = FeedContext(spark, source_dir).plays
    return shot_ops.with_strength(play_ops.filter_shots(plays)).select(
        "game_id", "play_idx", "situation_code", "owner_team_id", "strength"
    )


def with_player_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shooter and goalie first names of every shot."""
    return FeedContext(spark, source_dir).shots.select(
        "game_id", "play_idx", "shooter_id", "shooter_name", "goalie_id", "goalie_name"
    )


def with_empty_net(spark: SparkSession, source_dir: str) -> DataFrame:
    """Empty-net flag of every shot."""
    return FeedContext(spark, source_dir).shots.select(
        "game_id", "play_idx", "is_home", "situation_code", "goalie_name", "empty_net"
    )


def with_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distance of every shot to the nearer net."""
    plays = FeedContext(spark, source_dir).plays
    return shot_ops.with_distance(play_ops.filter_shots(plays)).select(
        "game_id", "play_idx", "x", "y", "distance"
    )


def located_shots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shots with both coordinates."""
    return shot_ops.located_shots(FeedContext(spark, source_dir).shots).select(
        "game_id", "play_idx", "season", "event_type", "x", "y"
    )


def orient_shots(spark: SparkSession, source_dir: str, seasons: Sequence[int] | None = None) -> DataFrame:
    """Located shots turned towards the net they really attack."""
    plays = FeedContext(spark, source_dir, seasons=seasons).plays
    return shot_ops.orient_shots(shot_ops.with_team(play_ops.filter_shots(plays)))


def filter_game_type(spark: SparkSession, source_dir: str, game_type: str = "02") -> DataFrame:
    """Shots of one game type."""
    return shot_ops.filter_game_type(FeedContext(spark, source_dir).shots, game_type).select(
        "game_id", "play_idx", "season", "game_type", "team", "event_type", "x", "y"
    )


def select_season_team(
    spark: SparkSession, source_dir: str, season: int | None = 2019, team: str | None = "Harrow Bay Pilots"
) -> DataFrame:
    """Shots of one season and one team."""
    ctx = FeedContext(spark, source_dir, seasons=None if season is None else [season])
    return shot_ops.select_season_team(ctx.shots, season, team).select(
        "game_id", "play_idx", "season", "team", "event_type", "x", "y", "shot_type"
    )


def first_shots(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The first n shots of each season in stored order."""
    return shot_ops.first_shots(FeedContext(spark, source_dir).shots, n)


def export_shot_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shot table written as one archive-layout CSV file per game."""
    ctx = FeedContext(spark, source_dir)
    # The files and the rows returned come from one reading of the games.
    return archive.export_shot_csv(spark, ctx.checkpointed(ctx.shots), ctx.store, ctx.games)


def migrate_legacy_shot_csv(spark: SparkSession, source_dir: str, integers_only: bool = False) -> DataFrame:
    """Archived CSV lines as typed shot rows, written to the shot table as its archive source."""
    ctx = FeedContext(spark, source_dir)
    migrated = archive.migrate_legacy_shot_csv(ctx.legacy_lines, integers_only)
    archive.write_archive_shots(spark, migrated, ctx.store)
    return migrated


def union_shots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed and archive shots in one table, duplicates kept."""
    ctx = FeedContext(spark, source_dir)
    return archive.union_shots(ctx.shots, archive.migrate_legacy_shot_csv(ctx.legacy_lines))


# ----------------------------------------------------------------- scoring
# Analyses cover all seasons unless `seasons` names some; then only theirs are read.


def shot_type_summary(
    spark: SparkSession, source_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Shots, goals, empty-net shots and rate per season and shot type."""
    return scoring.shot_type_summary(FeedContext(spark, source_dir, seasons=seasons).shots)


def expected_goals(spark: SparkSession, source_dir: str, holdout_season: int = 2023) -> DataFrame:
    """Every shot with its chance of becoming a goal, learned from the seasons before `holdout_season`."""
    return chances.expected_goals(FeedContext(spark, source_dir).shots, holdout_season)


def game_win_probability(spark: SparkSession, source_dir: str, holdout_season: int = 2023) -> DataFrame:
    """The home team's chance of winning after every play, learned from the seasons before `holdout_season`."""
    return win_probability.game_win_probability(FeedContext(spark, source_dir).games, holdout_season)


def rank_shot_types(
    spark: SparkSession, source_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Shot types ranked by each count within a season."""
    return scoring.rank_shot_types(scoring.shot_type_summary(FeedContext(spark, source_dir, seasons=seasons).shots))


def goal_rate_by_distance(
    spark: SparkSession, source_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Shots and goal share per season and exact distance."""
    return scoring.goal_rate_by_distance(FeedContext(spark, source_dir, seasons=seasons).shots)


def goal_rate_by_distance_bin(
    spark: SparkSession, source_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Shots, goals and rate in 5-foot distance bins per season."""
    return scoring.goal_rate_by_distance_bin(FeedContext(spark, source_dir, seasons=seasons).shots)


def goal_rate_by_distance_bin_all_eras(
    spark: SparkSession, source_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Distance-binned rates over archived and new shots together."""
    ctx = FeedContext(spark, source_dir, seasons=seasons)
    union = archive.union_shots(ctx.shots, archive.migrate_legacy_shot_csv(ctx.legacy_lines))
    return scoring.goal_rate_by_distance_bin(ctx.in_seasons(union))


def goal_rate_by_type_distance(
    spark: SparkSession, source_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Goal share per shot type in 5-foot bins closed on the right."""
    return scoring.goal_rate_by_type_distance(FeedContext(spark, source_dir, seasons=seasons).shots)


def goal_rate_matrix(
    spark: SparkSession, source_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Goal rate as a shot type by distance-bin matrix."""
    by_type = scoring.goal_rate_by_type_distance(FeedContext(spark, source_dir, seasons=seasons).shots)
    return scoring.goal_rate_matrix(by_type)


def goal_rate_by_strength(
    spark: SparkSession, source_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Shots, goals and rate per season and manpower situation."""
    return scoring.goal_rate_by_strength(FeedContext(spark, source_dir, seasons=seasons).shots)


def shooter_season_totals(
    spark: SparkSession, source_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Shots, goals and rate per season and shooter."""
    ctx = FeedContext(spark, source_dir, seasons=seasons)
    return scoring.shooter_season_totals(ctx.shots, ctx.players)


def scoring_leaders(
    spark: SparkSession, source_dir: str, n: int = 10, seasons: Sequence[int] | None = None
) -> DataFrame:
    """The n shooters with the most goals in each season."""
    ctx = FeedContext(spark, source_dir, seasons=seasons)
    return scoring.scoring_leaders(scoring.shooter_season_totals(ctx.shots, ctx.players), n)


def goalie_save_rates(
    spark: SparkSession, source_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Shots faced, goals against and save rate per season and goalie."""
    ctx = FeedContext(spark, source_dir, seasons=seasons)
    return scoring.goalie_save_rates(ctx.shots, ctx.players)


def team_season_shot_summary(
    spark: SparkSession, source_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Games, shots and goals for and against per season and team."""
    ctx = FeedContext(spark, source_dir, seasons=seasons)
    return scoring.team_season_shot_summary(ctx.games, ctx.shots)


def shot_distance_quantiles(
    spark: SparkSession, source_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Approximate median and 90th-percentile distance per season and shot type."""
    return scoring.shot_distance_quantiles(FeedContext(spark, source_dir, seasons=seasons).shots)


def season_standings(spark: SparkSession, source_dir: str, seasons: Sequence[int] | None = None) -> DataFrame:
    """Teams of each season ranked by points."""
    return season_ops.season_standings(FeedContext(spark, source_dir, seasons=seasons).games)


def team_ratings(spark: SparkSession, source_dir: str, seasons: Sequence[int] | None = None) -> DataFrame:
    """Teams of each season by strength, their opponents' strength counted in."""
    return season_ops.team_ratings(FeedContext(spark, source_dir, seasons=seasons).games)


def player_season_stats(spark: SparkSession, source_dir: str, seasons: Sequence[int] | None = None) -> DataFrame:
    """Each player's season record from all kinds of plays."""
    ctx = FeedContext(spark, source_dir, seasons=seasons)
    return season_ops.player_season_stats(ctx.games, ctx.players)


def player_profile_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each player's profile, when it held, and the shots taken under it."""
    ctx = FeedContext(spark, source_dir)
    shots = play_ops.filter_shots(ctx.plays)
    return profiles.player_profile_history(ctx.player_feed, shots, game_store.game_headers(ctx.games))


def team_strength_rates(spark: SparkSession, source_dir: str, seasons: Sequence[int] | None = None) -> DataFrame:
    """Each team's shots and goals per hour in each manpower situation."""
    return season_ops.team_strength_rates(FeedContext(spark, source_dir, seasons=seasons).plays)


def game_correction_log(spark: SparkSession, source_dir: str, seasons: Sequence[int] | None = None) -> DataFrame:
    """Plays that a later fetch changed, added or removed after their game was final."""
    return corrections.game_correction_log(FeedContext(spark, source_dir, seasons=seasons).validated)


def season_scoring_report(
    spark: SparkSession, source_dir: str, seasons: Sequence[int] = (2018, 2019, 2020)
) -> DataFrame:
    """Scoring of the listed seasons and its change between them; their shot maps are written too."""
    ctx = FeedContext(spark, source_dir, seasons=seasons)
    shots = ctx.checkpointed(ctx.shots)
    maps = spatial.team_shot_map(ctx.checkpointed(spatial.attacking_half_shots(shots)))
    overwrite_partitions(maps, f"{ctx.store}/team_shot_map", ["season"])
    return scoring.season_scoring_report(shots, seasons)


# --------------------------------------------------------------- sequences


def with_rebound(
    spark: SparkSession, source_dir: str, window: int = 3, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Rebound flag of every shot."""
    return sequences.with_rebound(FeedContext(spark, source_dir, seasons=seasons).shots, window).select(
        "game_id", "play_idx", "prior_play_idx", "seconds_since_prior", "is_rebound"
    )


def with_counter_attack(
    spark: SparkSession, source_dir: str, window: int = 5, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Counter-attack flag of every shot."""
    return sequences.with_counter_attack(FeedContext(spark, source_dir, seasons=seasons).plays, window)


def rebound_goal_rate(
    spark: SparkSession, source_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Scoring rate of rebound and other shots per season."""
    return sequences.rebound_goal_rate(FeedContext(spark, source_dir, seasons=seasons).shots)


def possession_chains(spark: SparkSession, source_dir: str, seasons: Sequence[int] | None = None) -> DataFrame:
    """Every possession: how a team won the puck, what it made of it and how it ended."""
    return sequences.possession_chains(FeedContext(spark, source_dir, seasons=seasons).plays)


# ----------------------------------------------------------------- spatial


def _half(ctx: FeedContext) -> DataFrame:
    return spatial.attacking_half_shots(ctx.shots)


def attacking_half_shots(
    spark: SparkSession, source_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Attacking-half shots folded onto one half-rink."""
    return _half(FeedContext(spark, source_dir, seasons=seasons))


def shot_grid(
    spark: SparkSession, source_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Dense 42 x 50 histogram of regular-season half-rink shots per season."""
    return spatial.shot_grid(_half(FeedContext(spark, source_dir, seasons=seasons)))


def season_teams(
    spark: SparkSession, source_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Teams with a regular-season half-rink shot, per season."""
    return spatial.season_teams(_half(FeedContext(spark, source_dir, seasons=seasons)))


def shot_grid_by_strength(
    spark: SparkSession, source_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Dense half-rink shot histogram per season and manpower situation."""
    half = spatial.attacking_half_shots(FeedContext(spark, source_dir, seasons=seasons).shots, extra=["strength"])
    return spatial.shot_grid(half, by=["strength"])


def league_shot_rate(
    spark: SparkSession, source_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """League shots per team per game in each cell."""
    return spatial.league_shot_rate(_half(FeedContext(spark, source_dir, seasons=seasons)))


def team_shot_rate(
    spark: SparkSession, source_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Each team's shots per game in each cell."""
    return spatial.team_shot_rate(_half(FeedContext(spark, source_dir, seasons=seasons)))


def _rates(ctx: FeedContext) -> tuple[DataFrame, DataFrame]:
    half = ctx.checkpointed(_half(ctx))
    return spatial.team_shot_rate(half), spatial.league_shot_rate(half)


def excess_shot_rate(
    spark: SparkSession, source_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Team minus league shot rate per cell."""
    team, league = _rates(FeedContext(spark, source_dir, seasons=seasons))
    return spatial.excess_shot_rate(team, league, "absolute")


def excess_shot_rate_pct(
    spark: SparkSession, source_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Team shot rate relative to the league per cell, in percent."""
    team, league = _rates(FeedContext(spark, source_dir, seasons=seasons))
    return spatial.excess_shot_rate(team, league, "percentage")


def smooth_shot_rate(
    spark: SparkSession, source_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Gaussian-smoothed excess shot rate of each team."""
    team, league = _rates(FeedContext(spark, source_dir, seasons=seasons))
    return spatial.smooth_shot_rate(spatial.excess_shot_rate(team, league))


def normalize_shot_rate(
    spark: SparkSession, source_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Smoothed excess scaled into [-1, 1], with contour bands."""
    team, league = _rates(FeedContext(spark, source_dir, seasons=seasons))
    return spatial.normalize_shot_rate(spatial.smooth_shot_rate(spatial.excess_shot_rate(team, league)))


def team_shot_map(
    spark: SparkSession, source_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Every team's map per season and cell, written partitioned by season."""
    ctx = FeedContext(spark, source_dir, seasons=seasons)
    half = ctx.checkpointed(_half(ctx))
    maps = spatial.team_shot_map(half)
    overwrite_partitions(maps, f"{ctx.store}/team_shot_map", ["season"])
    return ctx.in_seasons(spark.read.parquet(f"{ctx.store}/team_shot_map")).select(
        "season", "team", "lat_bin", "depth_bin", "team_rate", "league_rate", "excess",
        "smoothed", "normalized", "band",
    )


def shot_hot_zones(spark: SparkSession, source_dir: str, seasons: Sequence[int] | None = None) -> DataFrame:
    """Connected areas from which each team shoots clearly more, or less, than the league."""
    return zones.shot_hot_zones(team_shot_map(spark, source_dir, seasons))


# --------------------------------------------------------------- streaming


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_game_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Game fetches ingested as a stream; the games table once the feed is consumed."""
    from rinkframe.streaming import feeds as streams

    ctx = FeedContext(spark, source_dir)
    _await(streams.stream_game_ingest(spark, source_dir, ctx.store))
    return spark.read.parquet(streams.stream_games_path(ctx.store)).select(
        "game_id", "season", "game_type", "fetched_at", "game_state", "n_plays"
    )


def stream_player_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile fetches upserted as a stream; the players table once consumed."""
    from rinkframe.streaming import feeds as streams

    ctx = FeedContext(spark, source_dir)
    stream_store = f"{ctx.store}/stream"
    _await(streams.stream_player_dimension(spark, source_dir, stream_store))
    return player_store.read_players(spark, stream_store)


def stream_shot_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shots kept current as game fetches stream in; the shot table once consumed."""
    from rinkframe.streaming import feeds as streams

    ctx = FeedContext(spark, source_dir)
    players = ctx.checkpointed(ctx.players)
    _await(streams.stream_shot_table(spark, source_dir, ctx.store, players))
    return shot_ops.read_shots(spark, f"{ctx.store}/stream")


def live_game_scoreboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each game's latest state, score and shots from the stream of snapshots."""
    from rinkframe.streaming import feeds as streams

    ctx = FeedContext(spark, source_dir)
    _await(streams.live_game_scoreboard(spark, source_dir, ctx.store))
    return spark.read.parquet(streams.scoreboard_path(ctx.store)).select(
        "game_id", "game_state", "home_score", "away_score", "home_sog", "away_sog", "n_plays",
        "snapshots", "first_fetched_at", "last_fetched_at",
    )


def stream_goal_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every goal as the first snapshot to show it announced it, with those later taken back marked."""
    from rinkframe.streaming import feeds as streams

    ctx = FeedContext(spark, source_dir)
    _await(streams.stream_goal_alerts(spark, source_dir, ctx.store))
    return streams.goal_alerts(spark.read.parquet(streams.goal_sightings_path(ctx.store)))


def stream_stalled_games(spark: SparkSession, source_dir: str, limit_seconds: int = 180) -> DataFrame:
    """Silences of live games of more than the limit, as the watch over the feed reports them."""
    from rinkframe.streaming import feeds as streams

    ctx = FeedContext(spark, source_dir)
    _await(streams.stream_stalled_games(spark, source_dir, ctx.store, limit_seconds))
    return spark.read.parquet(streams.stalled_games_path(ctx.store, limit_seconds))


# ----------------------------------------------------------------- refresh


def refresh_season_outputs(
    spark: SparkSession, source_dir: str, seasons: Sequence[int] = ALL_SEASONS
) -> DataFrame:
    """The whole flow for the listed seasons: games, shots, players and analyses.

    Writes games, shots and players, then the season analyses, rewriting only
    the listed seasons' partitions; rerunning with the same input rewrites the
    same content. Returns one row per (output, season) with its row count.
    """
    ctx = FeedContext(spark, source_dir)
    wanted = [int(s) for s in seasons]
    feed = ctx.game_feed.where(F.col("season").isin(wanted))
    game_store.ingest_game_documents(spark, feed, ctx.store)
    games = game_store.read_stored_games(spark, ctx.store, wanted)
    players = player_store.write_player_dimension(spark, ctx.player_feed, ctx.store)
    shots = shot_ops.build_shot_table(play_ops.explode_plays(games), players)
    shot_ops.write_shots(spark, shots, games, ctx.store)
    stored_shots = shot_ops.read_shots(spark, ctx.store, wanted)

    analyses = {
        "goal_rate_by_distance_bin": scoring.goal_rate_by_distance_bin(stored_shots),
        "shot_type_summary": scoring.shot_type_summary(stored_shots),
        "goal_rate_by_type_distance": scoring.goal_rate_by_type_distance(stored_shots),
    }
    half = ctx.checkpointed(spatial.attacking_half_shots(stored_shots))
    analyses["team_shot_map"] = spatial.team_shot_map(half)
    for name, df in analyses.items():
        overwrite_partitions(df, f"{ctx.store}/{name}", ["season"])

    season_list = spark.createDataFrame([(s,) for s in wanted], "season int")
    counted = [
        ("games", games),
        ("shots", stored_shots),
        *[(name, spark.read.schema(df.schema).parquet(f"{ctx.store}/{name}").where(F.col("season").isin(wanted)))
          for name, df in analyses.items()],
    ]
    per_season = None
    for name, df in counted:
        counts = df.groupBy("season").agg(F.count(F.lit(1)).alias("rows"))
        rows = season_list.join(counts, "season", "left").select(
            F.lit(name).alias("output"), "season", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
        )
        per_season = rows if per_season is None else per_season.unionByName(rows)
    player_rows = player_store.read_players(spark, ctx.store).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("players").alias("output"), F.lit(None).cast("int").alias("season"), "rows"
    )
    return per_season.unionByName(player_rows)
