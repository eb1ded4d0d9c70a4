"""Language identification by rank-order n-gram profiles.

A language is described by its most frequent letter n-grams in order of
frequency. A document gets the same kind of profile, and each language is
charged, for every n-gram of the document, by how many places its rank is off;
the language with the least charge wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE_GRAMS = 300
UNKNOWN = "und"
PART_CHARS = 1 << 20
CHAR_BITS = 21


@cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, dtype=np.uint64)
    for point in range(table.size):
        if chr(point).isalpha():
            table[point] = ord(chr(point).lower()[0])
    return table


def _grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct letter 1-, 2- and 3-grams of `text` with their counts.

    Words are set off by a 0, which a gram may begin or end with. A gram is
    packed into one integer, 21 bits a letter.
    """
    distinct, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    one, two = np.uint64(CHAR_BITS), np.uint64(2 * CHAR_BITS)
    for start in range(0, len(text), PART_CHARS):
        points = np.frombuffer(text[start:start + PART_CHARS].encode("utf-32-le"), dtype=np.uint32)
        letters = np.concatenate([[np.uint64(0)], _letters()[points], [np.uint64(0)]])
        letters = letters[np.concatenate([[True], (letters[1:] != 0) | (letters[:-1] != 0)])]
        pairs = letters[:-1] << one | letters[1:]
        triples = letters[:-2] << two | letters[1:-1] << one | letters[2:]
        part = np.concatenate([letters[letters != 0], pairs | np.uint64(1 << 63), triples[letters[1:-1] != 0]])
        found, times = np.unique(part, return_counts=True)
        if not start:
            distinct, counts = found, times
        else:
            distinct, at = np.unique(np.concatenate([distinct, found]), return_inverse=True)
            counts = np.bincount(at, weights=np.concatenate([counts, times])).astype(np.int64)
    return distinct, counts


def _ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The `size` most frequent grams, ties in gram order."""
    if grams.size > size:
        least = np.partition(counts, grams.size - size)[grams.size - size]
        kept = counts >= least
        grams, counts = grams[kept], counts[kept]
    return grams[np.lexsort((grams, -counts))][:size]


def learn_profiles(labelled: DataFrame, grams: int = PROFILE_GRAMS, docs_per_language: int = 2000) -> dict[str, list[int]]:
    """Each language's most frequent n-grams, from rows of `doc_id`, `text` and `lang`.

    At most `docs_per_language` documents of a language are read, chosen by a
    hash of doc_id. Rows without text or language teach nothing. The result has
    `grams` numbers for each language, however large the table.
    """
    known = labelled.where("lang is not null and text is not null").select("doc_id", "lang", F.xxhash64("doc_id").alias("hash"))
    # Twice as many as wanted, by their even hashes, so that no task sorts a whole language.
    # Languages are few: their profiles, which are larger, are collected below.
    share = 2 * docs_per_language / F.count("*")
    shares = known.groupBy("lang").agg((share * 2.0**64 - 2.0**63).alias("last_hash"))
    order = Window.partitionBy("lang").orderBy("hash", "doc_id")
    chosen = (
        known.join(F.broadcast(shares), "lang").where(F.col("hash") <= F.col("last_hash"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= docs_per_language).select("doc_id", "lang").distinct()
    )
    # `docs_per_language` bounds the chosen ids, so the texts need no shuffle to meet them.
    sample = labelled.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                distinct, counts = _grams(text.as_py() or "")
                langs = pa.repeat(lang, distinct.size)
                yield pa.record_batch({"lang": langs, "gram": pa.array(distinct.view(np.int64)), "times": pa.array(counts)})

    totals = sample.mapInArrow(count, "lang string, gram long, times long").groupBy("lang", "gram").agg(F.sum("times").alias("times"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("times"), "gram"))
    top = totals.withColumn("place", place).where(F.col("place") <= grams).orderBy("lang", "place").collect()
    profiles: dict[str, list[int]] = {}
    for row in top:
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


class Identifier:
    """Out-of-place distances of a text to all profiles at once."""

    def __init__(self, profiles: dict[str, list[int]], grams: int):
        self.languages, self.size = sorted(profiles), grams
        ranked = [np.array(profiles[lang], dtype=np.int64).view(np.uint64) for lang in self.languages]
        self.grams = np.unique(np.concatenate([np.zeros(0, np.uint64), *ranked]))
        # Rank of each gram in each language; one row more for grams that none has.
        self.ranks = np.full((self.grams.size + 1, len(self.languages)), grams, dtype=np.int64)
        for column, profile in enumerate(ranked):
            self.ranks[np.searchsorted(self.grams, profile), column] = np.arange(profile.size)

    def predict(self, text: str | None) -> tuple[str, float]:
        distinct, counts = _grams(text or "")
        if not self.languages or distinct.size == 0 or not (distinct < np.uint64(1 << CHAR_BITS)).any():
            return UNKNOWN, 0.0
        profile = _ranked(distinct, counts, self.size)
        at = np.searchsorted(self.grams, profile)
        at[at == self.grams.size] = 0
        ranks = self.ranks[np.where(self.grams[at] == profile, at, self.grams.size)]
        missing = ranks == self.size
        charge = np.where(missing, self.size, np.abs(ranks - np.arange(profile.size)[:, None])).sum(axis=0)
        best = int(np.argmin(charge))
        return self.languages[best], float(1 - charge[best] / (self.size * profile.size))


def identify_language(docs: DataFrame, profiles: dict[str, list[int]], grams: int = PROFILE_GRAMS) -> DataFrame:
    """(`doc_id`, `lang_pred`, `score`) per row, from the text alone.

    A null text, or one without a letter, is `und` with score 0; so is every
    text when there are no profiles. Equal charges go to the first language in
    alphabetical order. The score is 1 for a text ranked just as its language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = Identifier(profiles, grams)
        for batch in batches:
            found = [identifier.predict(text.as_py()) for text in batch["text"]]
            langs, scores = pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())
            yield pa.record_batch({"doc_id": batch["doc_id"], "lang_pred": langs, "score": scores})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def with_language(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """`docs` without the documents that no language can be told for; where `lang` is null, the one found fills it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = Identifier(profiles, PROFILE_GRAMS)
        # Few rows at a time, so that a second copy of the texts never gets large.
        for batch in (whole.slice(start, 256) for whole in batches for start in range(0, whole.num_rows, 256)):
            found = [identifier.predict(text.as_py())[0] for text in batch["text"]]
            if "lang" in batch.schema.names:
                given = batch["lang"]
                batch = batch.set_column(batch.schema.get_field_index("lang"), "lang", pc.coalesce(given, pa.array(found, given.type)))
            yield batch.filter(pa.array([lang != UNKNOWN for lang in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def drop_unidentified(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """`docs` without the documents that no language can be told for."""
    # A doc_id may be null or repeated; with the text it tells documents apart.
    key = F.xxhash64(docs["doc_id"], docs["text"])
    found = identify_language(docs.select(key.alias("doc_id"), "text"), profiles)
    lost = found.where(F.col("lang_pred") == UNKNOWN).select(F.col("doc_id").alias("_lost"))
    return docs.join(lost.distinct(), key == F.col("_lost"), "left_anti")
