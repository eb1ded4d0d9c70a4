"""Fetching documents from the statistics service as a distributed job.

Keys (game or player ids) are spread over a chosen number of partitions,
which is the concurrency limit on the service. Each task calls the fetcher
for its keys and records (key, fetched_at, status, body) per request. A
fetcher is any callable `(key, *request_values) -> (status, body)`, so a
caller can plug in an HTTP client, a replay of recorded responses or a test
double. `request_cols` names columns of the key table handed to the fetcher
with each key (a URL, or the response recorded for a replay).

Spark may rerun a task, so the output should be landed once (written) before
anything else reads it: `land_fetches` appends one run's responses to a feed
folder in the feed tables' own layout (`as_game_feed`, `as_player_feed`), and
the ingest jobs read that folder. A rerun fetch is a repeated fetch, which the
ingest jobs already collapse.
"""

from __future__ import annotations

import datetime as dt
import http.client
import urllib.error
import urllib.request
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Fetcher = Callable[..., tuple[int, str | None]]

# A game id is the season's four digits followed by seven more (type, number).
GAME_ID_TAIL_DIGITS = 7

RESPONSES_HELD = 32

FETCHED = T.StructType(
    [
        T.StructField("key", T.LongType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)


def http_fetcher(url_template: str, timeout: float = 30.0) -> Fetcher:
    """A fetcher that GETs `url_template.format(key=...)`; any non-200 gives no body.

    The body is the text as received, whether or not it is JSON; validation
    judges it. A connection that fails or breaks off counts as status 503.
    """

    def fetch(key: int) -> tuple[int, str | None]:
        url = url_template.format(key=key)
        try:
            with urllib.request.urlopen(url, timeout=timeout) as response:
                status = response.status
                text = response.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, None
        except (http.client.HTTPException, OSError):
            return 503, None
        return status, text if status == 200 else None

    return fetch


def fetch_documents(
    keys: DataFrame,
    key_col: str,
    fetcher: Fetcher,
    partitions: int = 8,
    request_cols: Sequence[str] = (),
) -> DataFrame:
    """One output row per key row: the fetch time, status and body (NULL unless 200).

    `partitions` bounds how many requests run at once across the cluster.
    A task hands its responses on every `RESPONSES_HELD` requests, so it never
    holds more bodies than that.
    """
    extra = list(request_cols)

    def run(batches):
        import pandas as pd

        for batch in batches:
            rows = []
            values = [batch[c].tolist() for c in extra]
            for i, key in enumerate(batch[key_col].tolist()):
                status, body = fetcher(int(key), *(v[i] for v in values))
                stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                status = int(status)
                rows.append((int(key), stamp, status, body if status == 200 else None))
                if len(rows) == RESPONSES_HELD:
                    yield pd.DataFrame(rows, columns=FETCHED.names)
                    rows = []
            yield pd.DataFrame(rows, columns=FETCHED.names)

    spread = keys.select(F.col(key_col).cast("bigint").alias(key_col), *extra).repartition(
        partitions, key_col
    )
    return spread.mapInPandas(run, FETCHED)


def as_game_feed(fetched: DataFrame) -> DataFrame:
    """Fetched game documents in the game feed's layout, ready for ingest.

    The season is the first four digits of the game id, and the landing name
    follows the feed's `season_{season}_{game_id}.json`.
    """
    season = F.floor(F.col("key") / F.lit(10**GAME_ID_TAIL_DIGITS)).cast("int")
    return fetched.select(
        F.format_string("season_%d_%d.json", season, F.col("key")).alias("file_name"),
        F.col("key").alias("game_id"),
        season.alias("season"),
        "fetched_at",
        "status",
        "body",
    )


def as_player_feed(fetched: DataFrame) -> DataFrame:
    """Fetched player profiles in the player feed's layout."""
    return fetched.select(F.col("key").alias("player_id"), "fetched_at", "status", "body")


def land_fetches(fetched: DataFrame, path: str) -> DataFrame:
    """Append one run's responses to the feed folder at `path` and read the folder back.

    Writing first means the service is called once per key whatever reads the
    result later; the folder keeps one row per fetch across runs, as the feed
    tables do, so the ingest jobs pick the newest valid response per key.
    """
    fetched.write.mode("append").parquet(path)
    return fetched.sparkSession.read.schema(fetched.schema).parquet(path)
