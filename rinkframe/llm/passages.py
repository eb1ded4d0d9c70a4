"""Removing passages that repeat, exactly or nearly, inside otherwise different texts.

Paragraphs are cut where the words themselves say so: after a word whose hash
is the smallest for some words around. A passage copied into another text is
therefore cut at the same words there, wherever it stands in its paragraph.
Pieces get MinHash signatures over five-word shingles. Bands of one value each
keep recall high: two pieces with a Jaccard similarity of 0.8 miss all three
bands in 0.8 % of cases. Pieces that collide have their exact similarity
checked, and of each connected group the first piece stays.

Whole paragraphs are compared in the same way, among themselves: a changed word
can sink a piece of a dozen words, but not the paragraph around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkframe.llm.graph import bucket_links, connected_components, spanning_forest
from rinkframe.llm.storage import stored
from rinkframe.llm.words import hashed_words, mixed, word_bytes

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
# Repeated pieces inside a paragraph count from this many words in a row; less is a phrase.
LEAST_WORDS = 20
# A cut has the smallest hash among this many words on either side.
CUT_REACH = 5
# Odd multipliers for the words of a shingle, and a multiplier and an offset for each band, from fixed seeds.
_ODD = np.random.default_rng(4).integers(1, 1 << 63, size=SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_BANDS = np.random.default_rng(5).integers(1, 1 << 63, size=(3, 2), dtype=np.uint64) | np.uint64(1)
# Sets whole paragraphs apart from pieces with the same words.
_WHOLE = np.uint64(0xA0761D6478BD642F)
_WORD_BYTES = word_bytes(b" \t\n\r\v\f")


def _shingles(words: np.ndarray) -> np.ndarray:
    """Hash of the five words from each place on; the last four places have fewer."""
    hashes = np.zeros(words.size, dtype=np.uint64)
    for offset in range(SHINGLE_WORDS):
        hashes[:max(0, words.size - offset)] += words[offset:] * _ODD[offset]
    return mixed(hashes)


def _piece_starts(words: np.ndarray, paragraphs: np.ndarray) -> np.ndarray:
    """Numbers of the words that begin a piece: after a cut, or first in their paragraph."""
    least = np.ones(words.size, dtype=bool)
    for reach in range(1, CUT_REACH + 1):
        if reach < words.size:
            apart = paragraphs[reach:] != paragraphs[:-reach]
            least[reach:] &= apart | (words[reach:] <= words[:-reach])
            least[:-reach] &= apart | (words[:-reach] <= words[reach:])
    return np.flatnonzero(np.concatenate([[True], least[:-1] | (paragraphs[1:] != paragraphs[:-1])]))


def cut_pieces(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, places, identity, band values and kind of the pieces and whole paragraphs of `texts`.

    Places are start and end in code points and the numbers of the first word
    and of the one after the last. The kind is true for whole paragraphs. Fewer
    than five words say too little and are left out.
    """
    sizes = np.array([len(text.encode()) + 1 for text in texts])
    data = np.frombuffer("\n".join([*texts, ""]).encode(), dtype=np.uint8)
    starts, ends, words = hashed_words(data, _WORD_BYTES)
    if words.size < SHINGLE_WORDS:
        none = np.zeros(0, np.int64)
        return none, np.zeros((4, 0), np.int32), none, np.zeros((0, len(_BANDS)), np.int64), np.zeros(0, bool)
    paragraphs = np.searchsorted(np.flatnonzero(data == ord("\n")), starts)
    pieces, wholes = _piece_starts(words, paragraphs), np.flatnonzero(np.diff(paragraphs, prepend=-1))
    first = np.concatenate([pieces, wholes])
    last = np.concatenate([pieces[1:], [words.size], wholes[1:], [words.size]])
    long = last - first >= SHINGLE_WORDS
    whole = np.repeat([False, True], [pieces.size, wholes.size])[long]
    first, last = first[long], last[long]
    shingles = _shingles(words)
    # reduceat takes turns: the shingles that lie in a piece, then those that cross into the next.
    turns = np.column_stack([first, last - SHINGLE_WORDS + 1]).ravel()
    fold = lambda reduce, values: reduce.reduceat(values, turns)[::2] if turns.size else values[:0]
    identity = fold(np.add, mixed(shingles + np.uint64(1)))
    bands = np.column_stack([fold(np.minimum, mixed(shingles * a + b)) for a, b in _BANDS])
    identity[whole], bands[whole] = mixed(identity[whole] ^ _WHOLE), mixed(bands[whole] ^ _WHOLE)
    begins = np.cumsum(sizes) - sizes
    owners = np.searchsorted(begins, starts[first], side="right") - 1
    # Bytes that begin a code point, counted up to each place.
    points = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
    words_before = np.searchsorted(starts, begins)[owners]
    start, end = points[starts[first]] - points[begins[owners]], points[ends[last - 1]] - points[begins[owners]]
    places = np.array([start, end, first - words_before, last - words_before], dtype=np.int32)
    return owners, places, identity.view(np.int64), bands.view(np.int64), whole


def _piece_table(rows: DataFrame, rows_at_once: int = 64) -> DataFrame:
    schema = "doc_id long, digest long, start int, end int, first int, last int, node long, bands array<long>, whole boolean"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, rows_at_once):
                batch = whole.slice(begin, rows_at_once)
                owners, places, identity, bands, whole_paragraph = cut_pieces(batch["text"].to_pylist())
                owner, offsets = pa.array(owners), pa.array(np.arange(owners.size + 1, dtype=np.int32) * len(_BANDS))
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].take(owner), "digest": batch["digest"].take(owner),
                    **dict(zip(("start", "end", "first", "last"), map(pa.array, places))), "node": pa.array(identity),
                    "bands": pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(bands).ravel())),
                    "whole": pa.array(whole_paragraph),
                })

    return rows.mapInArrow(run, schema)


def _similar_links(group: dict[str, np.ndarray]) -> list[tuple[int, int]]:
    """Links between pieces with a Jaccard similarity of 0.8; one look at all shingles compares a piece with all others."""
    numbers: dict[tuple[str, ...], int] = {}
    shingles = [
        sorted({numbers.setdefault(tuple(words[k:k + SHINGLE_WORDS]), len(numbers)) for k in range(len(words) - SHINGLE_WORDS + 1)})
        for words in map(str.split, group["text"])
    ]
    sizes = np.array([len(own) for own in shingles])
    flat, owners = np.concatenate(shingles).astype(np.int64), np.repeat(np.arange(sizes.size), sizes)
    # Pieces that hold each shingle, one shingle after the other.
    holders, ends = owners[np.argsort(flat, kind="stable")], np.cumsum(np.bincount(flat, minlength=len(numbers)))

    def near(node: int, rest: np.ndarray) -> np.ndarray:
        holding = [holders[ends[own - 1] if own else 0:ends[own]] for own in shingles[node]]
        shared = np.bincount(np.concatenate([*holding, holders[:0]]), minlength=sizes.size)[rest]
        return shared >= LEAST_SIMILARITY * (sizes[rest] + sizes[node] - shared)

    return spanning_forest(sizes.size, near)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(`doc_id`, `digest`, `spans`) of documents with passages that stand earlier too.

    `spans` are structs of `start` and `end` in code points, in order: whole
    paragraphs of five words or more, and passages of twenty words at least;
    gaps of up to four words in a passage go with it. The first
    occurrence, by doc_id and place, is not among them. A null text is empty and
    has none; rows with equal doc_id and text are one document, and `digest`
    tells texts apart that share a doc_id.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("digest", F.xxhash64("text"))
    pieces = stored(_piece_table(rows))
    bands = pieces.select("node", F.explode("bands").alias("bucket"))
    # A band held by a single distinct piece joins nothing.
    several = stored(
        bands.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high"))
        .where("low != high").select("bucket")
    )
    meeting = stored(bands.join(several, "bucket", "left_semi").distinct())
    repeated = pieces.groupBy("node").agg(F.count("*").alias("times")).where("times > 1").select("node")
    # Every occurrence of a piece that stands elsewhere too or shares a band with another.
    wanted = stored(meeting.select("node").union(repeated).distinct())
    occurrences = stored(pieces.drop("bands").join(wanted, "node", "left_semi").distinct())
    place = F.struct("doc_id", "digest", "start")
    first = occurrences.join(meeting.select("node").distinct(), "node", "left_semi").groupBy("node").agg(
        F.min(F.struct(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"), "start", "end")).alias("first")
    )
    fuzzy = stored(meeting.join(first, "node").select("bucket", "node", "first.*"))
    texts = stored(
        fuzzy.join(rows, F.col("_id").eqNullSafe(rows["doc_id"]) & (F.col("_digest") == rows["digest"]))
        .select("bucket", "node", F.substring("text", F.col("start") + 1, F.col("end") - F.col("start")).alias("text"))
        .distinct()
    )
    components = connected_components(bucket_links(texts, _similar_links))
    grouped = occurrences.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    kept = grouped.groupBy("component").agg(F.min(place).alias("kept"))
    lost = grouped.join(kept, "component").where(~place.eqNullSafe(F.col("kept")))
    pieces_lost = F.array_sort(F.collect_set(F.struct("first", "last", "start", "end")))
    paragraphs_lost = F.collect_set(F.when(F.col("whole"), F.struct("first", "last", "start", "end")))
    return (
        lost.groupBy("doc_id", "digest").agg(pieces_lost.alias("pieces"), paragraphs_lost.alias("paragraphs"))
        .select("doc_id", "digest", _spans(F.col("pieces"), F.col("paragraphs")).alias("spans")).where(F.size("spans") > 0)
    )


def _spans(pieces: Column, paragraphs: Column) -> Column:
    """Long enough stretches of `pieces`, and all `paragraphs` whatever their length."""
    long = F.filter(_joined(pieces, SHINGLE_WORDS - 1), lambda s: s["last"] - s["first"] >= LEAST_WORDS)
    spans = _joined(F.array_sort(F.concat(long, paragraphs)), 0)
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))


def _joined(pieces: Column, gap: int) -> Column:
    """Sorted pieces joined where at most `gap` words part them."""
    none = F.expr("cast(array() as array<struct<first:int,last:int,start:int,end:int>>)")

    def join(done: Column, piece: Column) -> Column:
        previous = F.get(done, F.size(done) - 1)
        longer = F.struct(
            previous["first"].alias("first"), F.greatest(previous["last"], piece["last"]).alias("last"),
            previous["start"].alias("start"), F.greatest(previous["end"], piece["end"]).alias("end"),
        )
        near = piece["first"] - previous["last"] <= gap
        return F.when(near, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(
            F.concat(done, F.array(piece))
        )

    return F.aggregate(pieces, none, join)
