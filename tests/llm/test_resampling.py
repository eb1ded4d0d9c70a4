"""Drawing documents like a target, against plain Python over made-up texts."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from rinkframe.llm import resampling
from tests.llm.corpus import documents, odd_texts, words

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _buckets(text, count=500):
    return [zlib.crc32(word.encode()) % count for word in WORDS.findall((text or "").translate(ASCII_LOWER))]


def _drawn(texts, target, percent, least_words, buckets=500):
    """Expected (id, words, weight, score, rank) of texts numbered from 0."""
    corpus = Counter(b for text in texts for b in _buckets(text))
    wanted = Counter(b for text in target for b in _buckets(text))
    ratio = lambda b: (wanted[b] + 1) * (corpus.total() + buckets) / ((corpus[b] + 1) * (wanted.total() + buckets))
    rows = []
    for number, text in enumerate(texts):
        own = _buckets(text)
        weight = sum(math.floor(1000 * math.log(ratio(b))) for b in own) // len(own) if own else 0
        draw = int(hashlib.sha256(f"2024:{number}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))
        rows.append((number, len(own), weight, score))
    able = sorted((row for row in rows if row[1] >= least_words), key=lambda row: (-row[3], row[0]))
    rank = {row[0]: n for n, row in enumerate(able[:len(able) * percent // 100], 1)}
    return [(*row, rank.get(row[0])) for row in rows]


@pytest.mark.parametrize("few_rows", [3, 10_000])
def test_draw_equals_plain_python(spark, monkeypatch, few_rows):
    monkeypatch.setattr(resampling, "PIECE_BYTES", 100)
    monkeypatch.setattr(resampling.cutoff_key, "__defaults__", (few_rows,))
    texts = [*odd_texts(), "ÄÖ Äö " * 9, *(words(seed, 3 + seed % 20) for seed in range(60))]
    target = [words(5, 8), None, words(6, 30), ""]
    docs = documents(spark, texts).dropDuplicates(["doc_id"])
    found = resampling.draw_like_target(docs, documents(spark, target[:3]), 30, 5, buckets=500)
    # The target's last row repeats, as `documents` adds it once more.
    assert sorted(map(tuple, found.collect())) == _drawn(texts, [*target[:3], target[2]], 30, 5)


def test_repeated_rows_and_empty_tables(spark):
    some = documents(spark, ["one two three"] * 4)
    twice = some.union(some).union(documents(spark, ["one two three"]).selectExpr("null doc_id", "* except (doc_id)"))
    found = resampling.draw_like_target(twice, some, percent=50, least_words=1).collect()
    assert len(found) == twice.count()
    assert sorted(row["rank"] for row in found if row["rank"]) == list(range(1, len(found) // 2 + 1))
    assert resampling.draw_like_target(some.limit(0), some).collect() == []
    assert {row["rank"] for row in resampling.draw_like_target(some, some.limit(0)).collect()} == {None}


def test_cutoff_is_the_key_that_sorting_finds(spark):
    keys = [(n * 37 % 11, n % 3, n % 2) for n in range(200)]
    table = spark.createDataFrame(keys, "cost long, id long, digest long").repartition(5)
    for count in (1, 2, 77, 199, 200):
        assert resampling.cutoff_key(table, count, few_rows=4) == sorted(keys)[count - 1]
    assert resampling.cutoff_key(table, 0) is None
