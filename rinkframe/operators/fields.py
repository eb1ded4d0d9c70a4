"""What fields game documents really hold."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TYPE_NAMES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def document_fields(body: str) -> Counter:
    """How often each (path, type) occurs in one JSON document, at every depth."""
    found: Counter = Counter()
    # Only the type of a number matters, and a float takes any number of digits.
    waiting = [(None, json.loads(body, parse_int=float))]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            inside = [(key if path is None else f"{path}.{key}", item) for key, item in value.items()]
        elif isinstance(value, list):
            inside = [(f"{path}[]", item) for item in value]
        else:
            continue
        found.update((path, TYPE_NAMES[type(item)]) for path, item in inside)
        waiting.extend(inside)
    return found


def feed_field_profile(games: DataFrame) -> DataFrame:
    """Paths and types of the fields in each season's current games, and in how many games they occur.

    Spark's JSON functions need the fields named beforehand; here they are not
    known, so the documents are walked in Python. Each batch of them gives one
    row per field, not one per value.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, holding = Counter(), Counter()
            for season, body in zip(batch["season"].to_pylist(), batch["body"]):
                for field, count in document_fields(body.as_py()).items():
                    values[season, *field] += count
                    holding[season, *field] += 1
            yield pa.record_batch({
                "season": pa.array([season for season, _, _ in values], pa.int32()),
                # Half of a surrogate pair is valid in JSON but not in text.
                "path": pa.array([path.encode("utf-8", "replace").decode() for _, path, _ in values], pa.string()),
                "type": pa.array([kind for _, _, kind in values], pa.string()),
                "occurrences": pa.array(values.values(), pa.int64()),
                "games": pa.array([holding[field] for field in values], pa.int64()),
            })

    fields = games.select("season", "body").mapInArrow(walk, "season int, path string, type string, occurrences long, games long")
    totals = games.groupBy("season").agg(F.count("*").alias("all_games"))
    return (
        fields.groupBy("season", "path", "type").agg(F.sum("occurrences").alias("occurrences"), F.sum("games").alias("games"))
        .join(F.broadcast(totals), "season")
        .select("season", "path", "type", "occurrences", "games", (F.col("games") / F.col("all_games")).alias("share"))
    )
