"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most `d` bits agree in at least
`8 - d` of their eight bytes. An inverted index over byte positions finds such
pairs: a fingerprint is posted under bytes it holds at fixed positions, pairs
in a posting are tallied by the positional bytes they share, and only those
that reach the guaranteed minimum have their bits compared.

One byte alone would post a fingerprint beside 1/256 of the corpus. The eight
positions are therefore halved, and postings are keyed by every choice of
three positions within a half: five shared bytes leave at least three in one
half, so no pair within distance 3 escapes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkframe.llm.graph import bucket_links, connected_components, near_prints_forest
from rinkframe.llm.storage import stored

HASH_SEED = 42
BYTES = 8
PIECE_BYTES = 1 << 20


def _word_pieces(text: bytes) -> Iterator[list[bytes]]:
    """Words of `text`, a bounded part at a time; parts end at white space."""
    start = 0
    while start < len(text):
        end = start + PIECE_BYTES
        while end < len(text) and text[end] not in b" \t\n\r\v\f":
            end += 1
        yield text[start:end].split()
        start = end


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of the lower-cased (A-Z only) text's word shingles, repeats included.

    A bit is set if more than half the shingle hashes have it. A text with
    fewer words is one shingle; one without words has fingerprint zero.
    """
    ones, total, tail = np.zeros(64, dtype=np.int64), 0, []
    digest = partial(xxhash.xxh64_intdigest, seed=HASH_SEED)
    for words in _word_pieces((text or "").encode().lower()):
        words = tail + words
        tail = words[max(0, len(words) - shingle_words + 1):]
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
        hashes = np.fromiter(map(digest, shingles), dtype="<u8")
        total += hashes.size
        ones += _bit_counts(hashes)
    if not total:
        return digest(b" ".join(tail)) if tail else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little")
    return bits.sum(axis=0, dtype=np.int64)


def with_fingerprint(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(`doc_id`, `fingerprint`) per row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle_words) for text in batch["text"]]
            signed = np.array(prints, dtype=np.uint64).view(np.int64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": pa.array(signed)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _posting_positions(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of byte positions, one of which any two fingerprints within `max_bits` share whole."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the byte index serves distances of 0 to 3 bits")
    halves = range(0, BYTES // 2), range(BYTES // 2, BYTES)
    return [chosen for half in halves for chosen in combinations(half, 3)]


def fingerprint_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Spanning links between distinct fingerprints at most `max_bits` bits apart."""
    shifts = lambda chosen: [F.shiftrightunsigned("node", 8 * p).bitwiseAND(255) for p in chosen]
    keys = [F.xxhash64(F.lit(n), *shifts(chosen)) for n, chosen in enumerate(_posting_positions(max_bits))]
    postings = prints.select(F.explode(F.array(*keys)).alias("bucket"), "node")

    def find_links(group: dict[str, np.ndarray]) -> list[tuple[int, int]]:
        prints = group["node"].view(np.uint64)

        def near(node: int, rest: np.ndarray) -> np.ndarray:
            differing = prints[rest] ^ prints[node]
            shared = (differing.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
            hit = shared >= BYTES - max_bits
            hit[hit] = np.bitwise_count(differing[hit]) <= max_bits
            return hit

        return near_prints_forest(prints, max_bits, near)

    return bucket_links(postings, find_links)


def near_duplicate_components(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Each document's SimHash and near-duplicate group.

    Returns `doc_id`, `fingerprint` (long) and `component_id`, the smallest
    doc_id that chains of near fingerprints lead to. Equal fingerprints are one
    item in the search, whatever the number of copies. Texts without words all
    have fingerprint zero and link like any other; repeated rows stay repeated;
    a null doc_id keeps its row and never names a group unless it is alone.
    """
    prints = stored(with_fingerprint(docs, shingle_words))
    distinct = stored(prints.select(F.col("fingerprint").alias("node")).distinct())
    components = connected_components(fingerprint_links(distinct, max_bits))
    member = F.coalesce("component", "fingerprint")
    grouped = prints.join(components, prints.fingerprint == components.node, "left").withColumn("member", member)
    first = grouped.groupBy("member").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(first, "member").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """`docs` with exactly one row of each group of near duplicates, one with the smallest doc_id.

    A null doc_id counts as the smallest. Rows are told apart by doc_id and text,
    so equal rows leave one.
    """
    key = F.xxhash64("doc_id", "text")
    groups = near_duplicate_components(docs.select(key.alias("doc_id"), "text"), shingle_words, max_bits)
    named = groups.join(docs.select(key.alias("_kept"), F.col("doc_id").alias("named")), F.col("doc_id") == F.col("_kept"))
    kept = named.groupBy("component_id").agg(F.min(F.struct("named", "_kept"))["_kept"].alias("_kept"))
    return docs.withColumn("_kept", key).join(kept, "_kept", "left_semi").dropDuplicates(["_kept"]).select(*docs.columns)
