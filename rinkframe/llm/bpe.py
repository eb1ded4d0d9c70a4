"""Byte-level BPE encoding and decoding over a public rank file.

Encoding looks a pre-token up in two tiers. A minimal perfect hash over the
vocabulary settles pre-tokens that are tokens themselves. The others are
merged byte by byte: linked spans and a heap of neighbouring pairs give the
lowest rank first in O(n log n), also for a pre-token of a million bytes.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Splits a text into the pre-tokens that merges never cross.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Pre-tokens whose ids a worker remembers before it starts afresh, about 200 bytes each.
REMEMBERED = 200_000
# Longer pre-tokens are rare and not remembered.
REMEMBERED_CHARS = 64
# Longer texts are split in parts, at places where a pre-token begins anyway.
PART_CHARS = 1 << 19
# Rows encoded at a time, which bounds the memory of token lists.
ROWS = 256


def read_ranks(path: str) -> list[bytes]:
    """Tokens by rank, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranked) != list(range(len(ranked))):
        raise ValueError(f"{path}: ranks have gaps")
    return [ranked[rank] for rank in range(len(ranked))]


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


class Vocabulary:
    """Tokens behind a minimal perfect hash: as many slots as tokens, one probe each.

    Tokens fall into buckets; each bucket stores the displacement that sends
    its tokens to free slots, found largest bucket first.
    """

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.longest = max(map(len, tokens), default=0)
        size = len(tokens)
        self.buckets = size // 4 + 1
        hashes = np.array([xxhash.xxh3_64_intdigest(token) for token in tokens], dtype=np.uint64)
        members = np.argsort(hashes % np.uint64(self.buckets), kind="stable")
        counts = np.bincount((hashes % np.uint64(self.buckets)).astype(np.int64), minlength=self.buckets)
        ends = np.cumsum(counts)
        displacements = np.zeros(self.buckets, dtype=np.uint64)
        slots = np.full(size, -1, dtype=np.int64)
        for bucket in np.argsort(-counts, kind="stable"):
            if not counts[bucket]:
                break
            ranks = members[ends[bucket] - counts[bucket]:ends[bucket]]
            displacements[bucket], taken = self._place(hashes[ranks], slots)
            slots[taken] = ranks
        self.displacements = displacements.tolist()
        self.slots = slots.tolist()
        self.bytes = [self.rank(bytes([byte])) for byte in range(256)]
        if size and min(self.bytes) < 0:
            raise ValueError("the vocabulary lacks single bytes")
        self.pairs = {(a, b): self.rank(bytes([a, b])) for a in range(256) for b in range(256)}
        # The token that two neighbouring tokens make together.
        self.merged = {
            left << 32 | right: rank
            for rank, token in enumerate(tokens)
            for cut in range(1, len(token))
            if (left := self.rank(token[:cut])) >= 0 and (right := self.rank(token[cut:])) >= 0
        }

    @staticmethod
    def _place(hashes: np.ndarray, slots: np.ndarray, step: int = 1024) -> tuple[int, np.ndarray]:
        start, size = 0, np.uint64(slots.size)
        high, low = hashes >> np.uint64(32), hashes & np.uint64(0xFFFFFFFF) | np.uint64(1)
        while True:
            tried = np.arange(start, start + step, dtype=np.uint64)
            mixed = (high[:, None] ^ tried) * low[:, None]
            places = ((mixed >> np.uint64(16)) % size).astype(np.int64)
            free = (slots[places] < 0).all(axis=0)
            if len(hashes) > 1:
                ordered = np.sort(places, axis=0)
                free &= (ordered[1:] != ordered[:-1]).all(axis=0)
            if free.any():
                at = int(np.argmax(free))
                return start + at, places[:, at]
            start += step

    def rank(self, token: bytes) -> int:
        """The token's rank, or -1 if the vocabulary lacks it."""
        if not 0 < len(token) <= self.longest:
            return -1
        value = xxhash.xxh3_64_intdigest(token)
        mixed = ((value >> 32) ^ self.displacements[value % self.buckets]) * ((value & 0xFFFFFFFF) | 1)
        rank = self.slots[((mixed & 0xFFFFFFFFFFFFFFFF) >> 16) % len(self.slots)]
        return rank if self.tokens[rank] == token else -1

    def encode(self, piece: bytes) -> list[int]:
        """Ids of one pre-token."""
        rank = self.rank(piece)
        return [rank] if rank >= 0 else self._merge(piece)

    def _merge(self, piece: bytes) -> list[int]:
        size, merged = len(piece), self.merged.get
        ids = [self.bytes[byte] for byte in piece]
        # A span runs from its start to after[start] and has ids[start]; -1 where it was merged away.
        after, before = list(range(1, size + 1)), list(range(-1, size))
        # Heap entries hold the rank in the high bits and the place in the low ones.
        heap = [rank << 32 | at for at, rank in enumerate(map(self.pairs.__getitem__, zip(piece, piece[1:]))) if rank >= 0]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            rank, start = entry >> 32, entry & 0xFFFFFFFF
            middle = after[start]
            if ids[start] < 0 or middle == size or merged(ids[start] << 32 | ids[middle]) != rank:
                continue  # a neighbour has changed since
            end = after[middle]
            ids[start], ids[middle] = rank, -1
            after[start], before[end] = end, start
            if end < size and (wider := merged(rank << 32 | ids[end])) is not None:
                heappush(heap, wider << 32 | start)
            if start and (wider := merged(ids[before[start]] << 32 | rank)) is not None:
                heappush(heap, wider << 32 | before[start])
        return [rank for rank in ids if rank >= 0]


def _parts(text: str) -> Iterator[str]:
    """`text` in bounded parts; a lone space before a letter always begins a pre-token."""
    start = 0
    while len(text) - start > PART_CHARS:
        cut = _CUT.search(text, start + PART_CHARS)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


_CUT = regex.compile(r"(?<=\S) (?=\p{L})")


class _Remembered(dict):
    """Ids of pre-tokens as packed integers, found on first use."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        packed = array("i", self.vocabulary.encode(piece.encode())).tobytes()
        if len(piece) <= REMEMBERED_CHARS:
            self[piece] = packed
        return packed


class Encoder:
    """Encodes texts and remembers the pre-tokens it has seen, up to a bound."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN):
        self.vocabulary = vocabulary
        self.split = regex.compile(pattern).findall
        self.known = _Remembered(vocabulary)

    def encode_into(self, text: str, ids: array) -> None:
        for part in _parts(text):
            if len(self.known) > REMEMBERED:
                self.known.clear()
            ids.frombytes(b"".join(map(self.known.__getitem__, self.split(part))))


def encode_texts(
    docs: DataFrame, rank_file: str | None = None, pattern: str = SPLIT_PATTERN, decoded: bool = False
) -> DataFrame:
    """(`doc_id`, `ids`) per row of `docs`; a null text counts as empty.

    With `decoded`, the bytes that the ids stand for follow, as `decode_ids`
    gives them, without another pass through Python. The vocabulary, whose size the rank file fixes, is broadcast. A worker keeps
    its copy between tasks, and with it the pre-tokens it has merged.
    """
    encoder = Encoder(Vocabulary(read_ranks(rank_file or default_rank_file())), pattern)
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                batch = whole.slice(start, ROWS)
                ids, ends = array("i"), array("i", [0])
                for text in batch["text"]:
                    encoder.encode_into(text.as_py() or "", ids)
                    ends.append(len(ids))
                lists = pa.ListArray.from_arrays(np.frombuffer(ends, np.int32), np.frombuffer(ids, np.int32))
                columns = {"doc_id": batch["doc_id"], "ids": lists}
                if decoded:
                    token = encoder.vocabulary.tokens.__getitem__
                    texts = [b"".join(map(token, ids[start:end])) for start, end in zip(ends, ends[1:])]
                    columns["decoded"] = pa.array(texts, pa.binary())
                yield pa.record_batch(columns)

    schema = "doc_id long, ids array<int>" + ", decoded binary" * decoded
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """`encoded` (`doc_id`, `ids`) with the bytes its ids stand for as `decoded`."""
    tokens = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_file or default_rank_file()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = tokens.value.__getitem__
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                batch = whole.slice(start, ROWS)
                texts = [
                    b"".join(map(token, row.values.to_numpy().tolist())) if row.is_valid else None
                    for row in batch["ids"]
                ]
                columns = {"doc_id": batch["doc_id"], "ids": batch["ids"], "decoded": pa.array(texts, pa.binary())}
                yield pa.record_batch(columns)

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")
