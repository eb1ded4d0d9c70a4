"""Join helpers: broadcasting only sides whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast `df` only after checking that it has at most `max_rows` rows.

    The check counts at most `max_rows + 1` rows. Past the bound the frame is
    returned unchanged and Spark joins it with a shuffle. Callers pass frames
    that are cheap to count: small dimensions or checkpointed aggregates.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
