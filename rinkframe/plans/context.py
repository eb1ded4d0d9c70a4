"""The DataFrames every job starts from, declared once per source folder.

Each property is a plan over the raw feeds; `games` also runs the small job
that finds each game's latest valid fetch. Jobs that read the same derived table several times cut its lineage
with `checkpointed`, which writes it once to the session's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkframe.operators.plays import explode_plays
from rinkframe.operators.shots import build_shot_table
from rinkframe.session import checkpoint_dir, store_for
from rinkframe.sources.feeds import read_game_feed, read_legacy_shot_lines, read_player_feed
from rinkframe.sources.games import current_games, validate_game_feed
from rinkframe.sources.players import build_player_dimension


class FeedContext:
    """Raw feeds of one source folder and the tables derived from them.

    With `seasons` only these seasons' game fetches are read; the filter is
    applied where the feed is scanned.
    """

    def __init__(
        self, spark: SparkSession, source_dir: str, store: str | None = None, seasons: Sequence[int] | None = None
    ):
        self.seasons = seasons
        self.spark = spark
        self.source_dir = source_dir
        self._store = store

    @property
    def store(self) -> str:
        if self._store is None:
            self._store = store_for(self.spark, self.source_dir)
        return self._store

    def in_seasons(self, df: DataFrame) -> DataFrame:
        """Rows of the chosen seasons; all rows if none are chosen."""
        return df if self.seasons is None else df.where(F.col("season").isin([int(s) for s in self.seasons]))

    @cached_property
    def game_feed(self) -> DataFrame:
        return self.in_seasons(read_game_feed(self.spark, self.source_dir))

    @cached_property
    def player_feed(self) -> DataFrame:
        return read_player_feed(self.spark, self.source_dir)

    @cached_property
    def legacy_lines(self) -> DataFrame:
        return read_legacy_shot_lines(self.spark, self.source_dir)

    @cached_property
    def validated(self) -> DataFrame:
        return validate_game_feed(self.game_feed)

    @cached_property
    def games(self) -> DataFrame:
        return current_games(self.game_feed, self.validated)

    @cached_property
    def players(self) -> DataFrame:
        return build_player_dimension(self.player_feed)

    @cached_property
    def plays(self) -> DataFrame:
        return explode_plays(self.games)

    @cached_property
    def shots(self) -> DataFrame:
        return build_shot_table(self.plays, self.players)

    def checkpointed(self, df: DataFrame) -> DataFrame:
        """`df` written once to the reliable checkpoint folder, lineage cut."""
        checkpoint_dir(self.spark)
        return df.checkpoint(eager=True)
