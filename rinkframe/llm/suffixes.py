"""Removing every byte string that stands anywhere else in the corpus too.

A window of 200 bytes counts as repeated if the same 200 bytes start at another
place, in the same text or in any other. Two steps find all such windows.

*Anchors* narrow the corpus down. The anchor of a window is the 64-byte string
in it with the smallest hash, so equal windows have equal anchors, and a run of
neighbouring windows shares one. Runs whose anchor occurs once hold no repeats.
Runs that are equal as a whole repeat as a whole.

*Suffix sorting* settles the rest, the runs that agree in the anchor but not
throughout, as at the ends of a copied passage. Suffixes are sorted one bucket
(first byte) at a time by 31 bytes. Longer ties are resolved by ranks that were
computed beforehand for a difference cover: a sample of places, so chosen that
from any two suffixes some step of less than 31 leads to a sampled place in
both. Neighbours in the sorted order that agree in 200 bytes are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkframe.llm.graph import groups, in_bounded_groups
from rinkframe.llm.storage import stored

WINDOW = 200
ANCHOR = 64
# Anchor positions in one window.
REACH = WINDOW - ANCHOR + 1
# Places in an array that hold the low bits of a hash's position, and the bytes handled at a time.
POSITION_BITS = 24
PART_BYTES = 4 << 20
# Every number below 31 is the difference of two of these, modulo 31.
PERIOD = 31
COVER = (0, 1, 3, 8, 12, 18)
_BYTE_HASH = np.random.default_rng(3).integers(0, 1 << 63, size=256, dtype=np.uint64)


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the 64 bytes from each place on, built up by doubling."""
    hashes = _BYTE_HASH[data]
    width = 1
    while width < ANCHOR:
        hashes = hashes[:-width] * np.uint64(0x9E3779B97F4A7C15) + hashes[width:]
        hashes ^= hashes >> np.uint64(31)
        width *= 2
    return hashes


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each `width` neighbouring values, from running minimums of both sides of blocks."""
    size = values.size - width + 1
    padded = np.pad(values, (0, -values.size % width), constant_values=np.iinfo(np.uint64).max).reshape(-1, width)
    forward = np.minimum.accumulate(padded, axis=1).ravel()
    backward = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:size], forward[width - 1:width - 1 + size])


def _runs(data: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows, anchor hash and content hash of each run.

    `data` holds texts that end at `ends`; no window crosses an end.
    """
    none = np.zeros(0, dtype=np.int64)
    if len(data) < WINDOW:
        return none, none, none, none
    hashes = _anchor_hashes(np.frombuffer(data, dtype=np.uint8))
    places = np.arange(hashes.size, dtype=np.uint64)
    marked = hashes >> np.uint64(POSITION_BITS) << np.uint64(POSITION_BITS) | places
    anchors = _sliding_least(marked, REACH) & np.uint64((1 << POSITION_BITS) - 1)
    windows = np.arange(anchors.size)
    whole = np.repeat(ends, np.diff(ends, prepend=0))[:anchors.size] >= windows + WINDOW
    changes = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (whole[1:] != whole[:-1])]))
    counts = np.diff(changes, append=anchors.size)
    changes, counts = changes[whole[changes]], counts[whole[changes]]
    view = memoryview(data)
    contents = [
        xxhash.xxh3_64_intdigest(view[start:start + count + WINDOW - 1]) for start, count in zip(changes.tolist(), counts.tolist())
    ]
    buckets = hashes[anchors[changes].astype(np.int64)].view(np.int64)
    return changes, counts, buckets, np.array(contents, dtype=np.uint64).view(np.int64)


def _run_table(rows: DataFrame) -> DataFrame:
    """(`doc_id`, `digest`, `start`, `count`, `bucket`, `content`) of all runs; places are in bytes."""
    schema = "doc_id long, digest long, start int, count int, bucket long, content long"

    def table(batch: pa.RecordBatch, owners: list[int], offsets: list[int], parts: list[bytes]) -> pa.RecordBatch:
        ends = np.cumsum([len(part) for part in parts])
        starts, counts, buckets, contents = _runs(b"".join(parts), ends)
        part = np.searchsorted(ends, starts, side="right")
        begins = ends - [len(part) for part in parts] - np.array(offsets, dtype=np.int64)
        owner = pa.array(np.array(owners, dtype=np.int64)[part])
        return pa.record_batch({
            "doc_id": batch["doc_id"].take(owner), "digest": batch["digest"].take(owner),
            "start": pa.array((starts - begins[part]).astype(np.int32)), "count": pa.array(counts.astype(np.int32)),
            "bucket": pa.array(buckets), "content": pa.array(contents),
        })

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, offsets, parts, size = [], [], [], 0
            for owner, text in enumerate(batch["text"]):
                data = text.as_py().encode()
                # Parts of a very long text overlap, so that each window lies whole in one.
                for offset in range(0, max(1, len(data) - WINDOW + 1), PART_BYTES):
                    part = data[offset:offset + PART_BYTES + WINDOW - 1]
                    owners.append(owner)
                    offsets.append(offset)
                    parts.append(part)
                    size += len(part)
                    if size > PART_BYTES:
                        yield table(batch, owners, offsets, parts)
                        owners, offsets, parts, size = [], [], [], 0
            if parts:
                yield table(batch, owners, offsets, parts)

    return rows.mapInArrow(run, schema)


def _steps() -> np.ndarray:
    """For two remainders of 31, the step that leads both into the cover."""
    steps = np.zeros((PERIOD, PERIOD), dtype=np.int64)
    for one in range(PERIOD):
        for other in range(PERIOD):
            steps[one, other] = next(s for s in range(PERIOD) if (one + s) % PERIOD in COVER and (other + s) % PERIOD in COVER)
    return steps


_STEPS = _steps()


def _names(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by `keys`, the first being the most significant, and each row's rank, equal for equal rows."""
    order = np.lexsort(keys[::-1])
    fresh = np.zeros(order.size, dtype=bool)
    for key in keys:
        fresh[1:] |= key[order[1:]] != key[order[:-1]]
    ranks = np.empty(order.size, dtype=np.int64)
    ranks[order] = np.cumsum(fresh) + 1
    return order, ranks


def _first_bytes(words: np.ndarray, places: np.ndarray) -> list[np.ndarray]:
    """The 31 bytes from each place on, as four numbers that sort alike."""
    return [words[places], words[places + 8], words[places + 16], words[places + 24] >> np.uint64(8)]


def _cover_ranks(words: np.ndarray, size: int) -> np.ndarray:
    """Rank of the suffix at each sampled place, by its first 248 bytes."""
    places = np.flatnonzero(np.isin(np.arange(size) % PERIOD, COVER))
    ranks = np.zeros(size + 8 * PERIOD, dtype=np.int64)
    ranks[places] = _names(*_first_bytes(words, places))[1]
    for step in (PERIOD, 2 * PERIOD, 4 * PERIOD):
        ranks[places] = _names(ranks[places], ranks[places + step])[1]
    return ranks


def sorted_suffixes(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """`places` in the order of the suffixes of `data` that begin there, by 200 bytes at least.

    Sorts one bucket at a time, so besides the cover ranks only one bucket's
    keys are in memory. Ties of 31 bytes are split around a pivot until none is left.
    """
    padded = np.concatenate([data, np.zeros(8 * PERIOD, dtype=np.uint8)])
    words = np.zeros(padded.size - 7, dtype=np.uint64)
    for at in range(8):
        words = words << np.uint64(8) | padded[at:padded.size - 7 + at]
    ranks = _cover_ranks(words, data.size)
    buckets = data[places]
    return np.concatenate([
        places[:0], *(_sorted_bucket(words, ranks, places[buckets == first]) for first in np.unique(buckets))
    ])


def _sorted_bucket(words: np.ndarray, ranks: np.ndarray, places: np.ndarray) -> np.ndarray:
    order, ties = _names(*_first_bytes(words, places))
    places, ties = places[order], ties[order]
    open_ = np.arange(places.size)
    while open_.size:
        # Only suffixes that tie with a neighbour go on.
        tie = ties[open_]
        same = np.concatenate([[False], tie[1:] == tie[:-1], [False]])
        open_ = open_[same[1:] | same[:-1]]
        if not open_.size:
            break
        tie, at = ties[open_], places[open_]
        starts = np.flatnonzero(np.concatenate([[True], tie[1:] != tie[:-1]]))
        sizes = np.diff(starts, append=tie.size)
        pivot = np.repeat(at[starts + sizes // 2], sizes)
        step = _STEPS[at % PERIOD, pivot % PERIOD]
        side = np.sign(ranks[at + step] - ranks[pivot + step])
        order = np.lexsort((side, tie))
        places[open_], side = at[order], side[order]
        # Three new groups in place of each; those equal to the pivot are settled.
        fresh = np.concatenate([[True], (tie[1:] != tie[:-1]) | (side[1:] != side[:-1])])
        ties[open_] = open_[np.maximum.accumulate(np.where(fresh, np.arange(fresh.size), 0))]
        open_ = open_[side != 0]
    return places


def repeated_windows(texts: list[bytes]) -> list[np.ndarray]:
    """For each text, which of its windows start in another place of `texts` as well."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    sizes = np.array([len(text) for text in texts])
    begins = np.cumsum(sizes) - sizes
    counts = np.maximum(sizes - WINDOW + 1, 0)
    places = np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    ordered = sorted_suffixes(data, places)
    repeated = np.zeros(data.size, dtype=bool)
    if ordered.size > 1:
        strings = np.lib.stride_tricks.sliding_window_view(data, WINDOW)
        for start in range(0, ordered.size - 1, 1 << 16):
            one, other = ordered[start:start + (1 << 16)], ordered[start + 1:start + (1 << 16) + 1]
            one = one[:other.size]
            close = data[one + WINDOW - 1] == data[other + WINDOW - 1]
            one, other = one[close], other[close]
            equal = (strings[one] == strings[other]).all(axis=1)
            repeated[one[equal]] = repeated[other[equal]] = True
    return [repeated[begin:begin + count] for begin, count in zip(begins, counts)]


def _stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each stretch of set flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def _search_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows (`first` to before `last`) of each distinct run, group by group."""
    for table, bounds in groups(batches):
        buckets, contents, texts, start = table["bucket"].to_numpy(), table["content"].to_numpy(), table["data"], 0
        for end in bounds[1:].tolist():
            # Small groups are sorted together, since equal windows share a bucket. Cells of
            # one bucket have runs in common, which must not meet themselves.
            if end < table.num_rows and end - start < 4096 and buckets[end] != buckets[end - 1]:
                continue
            owners, firsts, lasts = [], [], []
            for owner, flags in enumerate(repeated_windows(texts.slice(start, end - start).to_pylist()), start):
                for first, last in zip(*_stretches(flags)):
                    owners.append(owner)
                    firsts.append(first)
                    lasts.append(last)
            owner = np.array(owners, dtype=np.int64)
            yield pa.record_batch({
                "bucket": pa.array(buckets[owner]), "content": pa.array(contents[owner]),
                "first": pa.array(firsts, pa.int32()), "last": pa.array(lasts, pa.int32()),
            })
            start = end


def repeated_strings(docs: DataFrame) -> DataFrame:
    """(`doc_id`, `digest`, `spans`): the stretches of windows that stand elsewhere too.

    `spans` are structs of `first` and `last`, the byte places where the first
    and the last repeated window of a stretch start. Null texts are empty and
    texts under 200 bytes have no window. Two rows with the same text repeat
    each other, also if they share a doc_id; `digest` tells texts apart there.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("digest", F.xxhash64("text"))
    runs = stored(_run_table(rows))
    shared = runs.groupBy("bucket").agg(F.count("*").alias("times")).where("times > 1").select("bucket")
    runs = stored(runs.join(shared, "bucket", "left_semi"))
    place = F.struct("doc_id", "digest", "start", "count")
    distinct = runs.groupBy("bucket", "content").agg(F.count("*").alias("times"), F.min(place).alias("sample"))
    several = distinct.groupBy("bucket").agg(F.count("*").alias("contents")).where("contents > 1").select("bucket")
    open_ = distinct.join(several, "bucket", "left_semi").select("bucket", "content", "sample.*")
    data = F.substring(F.col("text").cast("binary"), F.col("start") + 1, F.col("count") + (WINDOW - 1))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest"))
    samples = stored(
        rows.dropDuplicates(["doc_id", "digest"]).join(open_.withColumnsRenamed({"doc_id": "_id", "digest": "_digest"}), same)
        .select("bucket", "content", data.alias("data"))
    )
    found = in_bounded_groups(samples, "content", 4096).mapInArrow(
        _search_groups, "bucket long, content long, first int, last int"
    )
    whole = distinct.where("times > 1").select("bucket", "content")
    copied = runs.join(whole, ["bucket", "content"], "left_semi").select(
        "doc_id", "digest", F.col("start").alias("first"), (F.col("start") + F.col("count") - 1).alias("last")
    )
    partly = runs.join(found.distinct(), ["bucket", "content"]).select(
        "doc_id", "digest", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last") - 1).alias("last")
    )
    spans = F.array_sort(F.collect_set(F.struct("first", "last")))
    return copied.union(partly).groupBy("doc_id", "digest").agg(spans.alias("spans"))


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """(`doc_id`, `n_bytes`, `spans`, `kept`) per row: all bytes under repeated windows are cut.

    `spans` are the cut stretches as structs of `start` and `end` in bytes;
    `kept` is the rest as binary, since a cut may fall inside a character.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    spans = repeated_strings(docs).toDF("_id", "_digest", "spans")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_digest"))
    schema = "doc_id long, n_bytes long, spans array<struct<start:int,end:int>>, kept binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, cuts, sizes = [], [], []
            for text, spans in zip(batch["text"], batch["spans"]):
                data, done, merged = text.as_py().encode(), 0, []
                for span in spans.as_py() or ():
                    start, end = span["first"], span["last"] + WINDOW
                    if merged and start <= merged[-1]["end"]:
                        merged[-1]["end"] = max(end, merged[-1]["end"])
                    else:
                        merged.append({"start": start, "end": end})
                rest = []
                for span in merged:
                    rest.append(data[done:span["start"]])
                    done = span["end"]
                kept.append(b"".join([*rest, data[done:]]))
                cuts.append(merged)
                sizes.append(len(data))
            spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_bytes": pa.array(sizes, pa.int64()),
                "spans": pa.array(cuts, spans_type), "kept": pa.array(kept, pa.binary()),
            })

    return rows.join(spans, same, "left").select("doc_id", "text", "spans").mapInArrow(cut, schema)
