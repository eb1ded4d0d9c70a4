"""Drawing the documents that look most like a target text collection.

Words are hashed into buckets. How much more often a bucket occurs in the target
than in the corpus is its gain, and a document weighs what its words gain on
average. A fixed random amount for each document turns the highest scores into a
draw without replacement, in which heavier documents are likelier. The score at
which the draw ends is found by selection, so only drawn documents are sorted.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkframe.llm.storage import stored
from rinkframe.llm.words import word_bytes

# Bytes of text that are taken apart at once; longer texts are cut between words.
PIECE_BYTES = 1 << 22
# Words of more bytes are rare enough to be hashed one by one.
LONG_WORD = 32
_SEPARATORS = bytes(byte for byte in range(128) if not (chr(byte).isascii() and chr(byte).isalnum()))
_IS_WORD = word_bytes(_SEPARATORS)
_NEXT_SEPARATOR = re.compile(b"[" + re.escape(_SEPARATORS) + b"]").search
_LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)
# The highest keys are found exactly once so few rows are left that the driver can sort them.
FEW_ROWS = 20_000


def _crc_steps() -> np.ndarray:
    """What the checksum's polynomial makes of each byte."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, steps >> 1 ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


_CRC_STEPS = _crc_steps()


def word_checksums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and CRC-32 of each word in lower-case `data`, longest words first."""
    edges = np.flatnonzero(np.diff(_IS_WORD[data], prepend=False, append=False))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    order = np.argsort(-np.minimum(sizes, LONG_WORD + 1).astype(np.int16), kind="stable")
    starts, sizes = starts[order], sizes[order]
    sums = np.full(starts.size, 0xFFFFFFFF, dtype=np.uint32)
    some = starts.size
    for at in range(min(LONG_WORD, int(sizes.max(initial=0)))):
        some = np.count_nonzero(sizes[:some] > at)
        part = sums[:some]
        sums[:some] = _CRC_STEPS[(part ^ data[starts[:some] + at]) & 0xFF] ^ part >> 8
    sums ^= np.uint32(0xFFFFFFFF)
    for long in range(np.count_nonzero(sizes > LONG_WORD)):
        sums[long] = zlib.crc32(data[starts[long]:starts[long] + sizes[long]])
    return starts, sums


def _pieces(texts: Sequence[str | None]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Texts as bytes with their numbers, about `PIECE_BYTES` at a time."""
    owners, parts, size = [], [], 0
    for owner, text in enumerate(texts):
        data, at = (text or "").encode(), 0
        while at < len(data):
            end = at + PIECE_BYTES
            cut = _NEXT_SEPARATOR(data, end) if end < len(data) else None
            end = cut.end() if cut else len(data)
            owners.append(owner)
            parts.append(data[at:end])
            size, at = size + end - at, end
            if size >= PIECE_BYTES:
                yield owners, parts
                owners, parts, size = [], [], 0
    if parts:
        yield owners, parts


def text_buckets(texts: Sequence[str | None], buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For all words of `texts` the number of their text and their bucket, some texts at a time."""
    for owners, parts in _pieces(texts):
        data = _LOWER[np.frombuffer(b"\n".join(parts), dtype=np.uint8)]
        ends = np.cumsum([len(part) + 1 for part in parts])
        starts, sums = word_checksums(data)
        yield np.array(owners)[np.searchsorted(ends, starts, side="right")], sums % buckets


def bucket_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    """How many words of all texts fall into each bucket; the driver gets one number for each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, found in text_buckets(batch["text"].to_pylist(), buckets):
                counts += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": pa.array(used.astype(np.int32)), "words": pa.array(counts[used])})

    found = docs.select("text").mapInArrow(count, "bucket int, words long").groupBy("bucket").agg(F.sum("words"))
    counts = np.zeros(buckets, dtype=np.int64)
    for bucket, words in found.collect():
        counts[bucket] = words
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the target, rounded down."""
    all_corpus, all_target = int(corpus.sum()) + corpus.size, int(target.sum()) + target.size
    return np.array([
        math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
        for s, t in zip(corpus.tolist(), target.tolist())
    ], dtype=np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """(`doc_id`, `digest`, `n_features`, `weight`) per row: its words and their average gain, rounded down."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, total = np.zeros((2, batch.num_rows), dtype=np.int64)
            for owners, found in text_buckets(batch["text"].to_pylist(), gains.size):
                words += np.bincount(owners, minlength=batch.num_rows)
                total += np.bincount(owners, gains[found], batch.num_rows).astype(np.int64)
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "digest": batch["digest"], "n_features": pa.array(words),
                "weight": pa.array(total // np.maximum(words, 1)),
            })

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("digest"), "text")
    return rows.mapInArrow(weigh, "doc_id long, digest long, n_features long, weight long")


KEY = ("cost", "id", "digest")


def _key(values: Sequence[int]) -> Column:
    return F.struct(*[F.lit(value).cast("long").alias(name) for name, value in zip(KEY, values)])


def _partition_medians(keys: DataFrame, pivot: tuple[int, ...] | None) -> list[tuple]:
    """For each partition and side of `pivot` (-1, 0, 1): how many keys it has there and their median."""

    def medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [pa.Table.from_batches([batch]) for batch in batches]
        found = []
        if tables:
            columns = [pa.concat_tables(tables)[name].to_numpy() for name in KEY]
            side = np.zeros(columns[0].size, dtype=np.int8)
            for column, value in zip(reversed(columns), reversed(pivot or ())):
                side = np.where(column == value, side, np.where(column < value, -1, 1))
            for which in (-1, 0, 1):
                some = np.flatnonzero(side == which)
                if some.size:
                    middle = some[np.lexsort([column[some] for column in reversed(columns)])[(some.size - 1) // 2]]
                    found.append((which, some.size, *(int(column[middle]) for column in columns)))
        yield pa.record_batch([pa.array(values, pa.int64()) for values in zip(*found)] or [pa.array([], pa.int64())] * 5,
                              names=["side", "rows", *KEY])

    return [tuple(row) for row in keys.select(*KEY).mapInArrow(medians, "side long, rows long, cost long, id long, digest long").collect()]


def cutoff_key(keys: DataFrame, count: int, few_rows: int = FEW_ROWS) -> tuple[int, ...] | None:
    """The `count`-th smallest key of `keys`, or None if `count` is 0; there must be that many.

    Every partition names the median of its remaining keys. The median of these,
    each weighted by the keys behind it, has at least a quarter of all keys on
    either side, so each pass over the keys discards at least that share. The
    driver gets one row for each partition and side, and at last `few_rows` keys.
    """
    if not count:
        return None
    order, left = F.struct(*KEY), keys
    sides = _partition_medians(keys, None)
    while True:
        rows = sum(side[1] for side in sides)
        if rows <= few_rows:
            return tuple(sorted(tuple(row) for row in left.select(*KEY).collect())[count - 1])
        seen = 0
        for _, weight, *median in sorted(sides, key=lambda side: side[2:]):
            seen += weight
            if 2 * seen >= rows:
                break
        pivot = tuple(median)
        found = _partition_medians(left, pivot)
        below, equal = (sum(side[1] for side in found if side[0] == which) for which in (-1, 0))
        if below < count <= below + equal:
            return pivot
        bound = _key(pivot)
        if count <= below:
            left, sides = left.where(order < bound), [side for side in found if side[0] == -1]
        else:
            left, sides = left.where(order > bound), [side for side in found if side[0] == 1]
            count -= below + equal


def ranked(rows: DataFrame) -> DataFrame:
    """`rows` with `rank`, their place from 1 in the order of their keys, over many partitions."""
    place = F.monotonically_increasing_id()
    placed = stored(rows.repartitionByRange(*KEY).sortWithinPartitions(*KEY).withColumn("place", place))
    part = F.shiftright("place", 33)
    # One row for each partition, so this window is small however many rows there are.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy(part.alias("part")).agg(F.count("*").alias("rows")).select(
        "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before")
    )
    row = F.col("place").bitwiseAND((1 << 33) - 1)
    return placed.join(F.broadcast(before), part == F.col("part")).withColumn("rank", F.col("before") + row + 1).select(*rows.columns, "rank")


def draw_like_target(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, buckets: int = 10_000, seed: int = 2024
) -> DataFrame:
    """(`doc_id`, `n_features`, `weight`, `score`, `rank`) of every row of `docs`.

    Draws `percent` of the documents with `least_words` or more words, by the
    texts of `target`; `rank` counts the drawn ones from 1 and is null for the
    others. A null text has no words and weight 0. A null doc_id draws as if it
    were empty text and wins ties, equal scores go to the smaller doc_id, and of
    rows with equal doc_id and score the digest of their text decides. Equal
    rows are drawn one by one.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(draw, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = stored(
        document_weights(docs, gains)
        .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
        .withColumn("cost", -F.col("score"))
        .withColumn("id", F.coalesce("doc_id", F.lit(-(1 << 63))))
    )
    eligible = F.col("n_features") >= least_words
    count = scored.where(eligible).count() * percent // 100
    last = cutoff_key(scored.where(eligible), count)
    drawn = eligible & (F.struct(*KEY) <= _key(last)) if last else F.lit(False)
    winners = ranked(scored.where(drawn)).withColumn("rank", F.when(F.col("rank") <= count, F.col("rank")))
    others = scored.where(~drawn).withColumn("rank", F.lit(None).cast("long"))
    return winners.unionByName(others).select("doc_id", "n_features", "weight", "score", "rank")
