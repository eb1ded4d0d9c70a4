"""Nearest vectors through an inverted multi-index.

The two halves of all vectors are quantised apart, so a few centroids for each
half make many cells: one for each pair. A query takes the pairs in order of
summed distance until their cells hold enough entries, and ranks these entries
by their true distance. How many are enough is measured, not guessed: a sample
of vectors is first compared with all others.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkframe.llm.storage import stored

# Centroids are learned from so many vectors; more would be too few vectors for each.
TRAINING_VECTORS = 20_000
MOST_CENTROIDS = 256
ENTRIES_PER_CELL = 50
# So many vectors are compared with all others to see how far a search must go.
MEASURED_VECTORS = 200
# Entries that a task holds while queries pass by.
BLOCK_ENTRIES = 16_384


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _squares(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distance of each query to each point."""
    return (queries * queries).sum(axis=1)[:, None] + (points * points).sum(axis=1) - 2 * queries @ points.T


def learn_centroids(points: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """k-means over `points`, starting from the first `count` of them."""
    centroids = points[:count].copy()
    for _ in range(rounds):
        own = _squares(points, centroids).argmin(axis=1)
        rows = np.bincount(own, minlength=count)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, points)
        centroids[rows > 0] = sums[rows > 0] / rows[rows > 0, None]
    return centroids


class MultiIndex:
    """Centroids of both halves, and how many entries each pair of them has."""

    def __init__(self, sample: np.ndarray, centroids: int):
        self.middle = sample.shape[1] // 2
        self.halves = [learn_centroids(half, min(centroids, len(sample))) for half in np.split(sample, [self.middle], axis=1)]
        self.sizes = np.zeros([len(half) for half in self.halves], dtype=np.int64)

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [_squares(half, own) for half, own in zip(np.split(vectors, [self.middle], axis=1), self.halves)]

    def cells(self, first: np.ndarray, second: np.ndarray, wanted: int) -> dict[int, list[int]]:
        """The nearest pairs of centroids that together hold `wanted` entries, as second ones for each first."""
        firsts, seconds = np.argsort(first, kind="stable").tolist(), np.argsort(second, kind="stable").tolist()
        heap, found, seen = [(first[firsts[0]] + second[seconds[0]], 0, 0)], {}, 0
        while heap and seen < wanted:
            _, a, b = heapq.heappop(heap)
            size = self.sizes[firsts[a], seconds[b]]
            if size:
                found.setdefault(firsts[a], []).append(seconds[b])
                seen += size
            # Each pair is reached once: from its left neighbour, or in the first column from above.
            steps = [(a, b + 1), (a + 1, b)] if b == 0 else [(a, b + 1)]
            for a, b in steps:
                if a < len(firsts) and b < len(seconds):
                    heapq.heappush(heap, (first[firsts[a]] + second[seconds[b]], a, b))
        return found

    def blocks(self) -> np.ndarray:
        """Over how many blocks the entries of each first centroid are spread."""
        return -(-self.sizes.sum(axis=1) // BLOCK_ENTRIES)


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """(`vec_id`, `embedding`) of the vectors that can be compared, one for each id."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = embeddings.where(F.col("vec_id").isNotNull() & whole & F.exists("embedding", lambda x: x != 0))
    sizes = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return usable.where(F.size("embedding") == (sizes["size"] if sizes else 0)).groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    ).agg(F.min("embedding").alias("embedding"))


def _placed(vectors: DataFrame, index: MultiIndex) -> DataFrame:
    """`vectors` with the number of the nearest centroid of each half."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = (d.argmin(axis=1).astype(np.int32) for d in index.distances(_matrix(batch["embedding"])))
            yield pa.record_batch([*batch.columns, pa.array(first), pa.array(second)], names=[*batch.schema.names, "first", "second"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.mapInArrow(place, f"vec_id long, embedding {kind}, first int, second int")


def _aimed(queries: DataFrame, index: MultiIndex, wanted: int) -> DataFrame:
    """One row per query, first centroid and block to search there, with the second centroids that count."""
    blocks = index.blocks().tolist()

    def aim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (at, first, block, seconds)
                for at, near in enumerate(zip(*index.distances(_matrix(batch["embedding"]))))
                for first, seconds in index.cells(*near, wanted).items()
                for block in range(blocks[first])
            ]
            own, first, block, seconds = zip(*rows) if rows else ((),) * 4
            own = pa.array(own, pa.int64())
            yield pa.record_batch({
                "vec_id": batch["vec_id"].take(own), "embedding": batch["embedding"].take(own),
                "first": pa.array(first, pa.int32()), "block": pa.array(block, pa.int32()),
                "seconds": pa.array(seconds, pa.list_(pa.int32())),
            })

    kind = queries.schema["embedding"].dataType.simpleString()
    return queries.select("vec_id", "embedding").mapInArrow(
        aim, f"vec_id long, embedding {kind}, first int, block int, seconds array<int>"
    )


def _nearest(queries: pa.RecordBatch, entries: pa.Table, count: int) -> Iterator[tuple]:
    """(query, entry, second centroid, distance) of the `count` nearest entries in the cells that each query names."""
    ids, points = entries["vec_id"].to_numpy(), _matrix(entries["embedding"].combine_chunks())
    cells = entries["seconds"].combine_chunks().flatten().to_numpy()
    sizes = (points * points).sum(axis=1)
    for start in range(0, queries.num_rows, 64):
        some = queries.slice(start, 64)
        vectors = _matrix(some["embedding"])
        squares = _squares(vectors, points)
        for query, vector, near, seconds in zip(some["vec_id"].to_pylist(), vectors, squares, some["seconds"].to_pylist()):
            allowed = np.flatnonzero(np.isin(cells, seconds) & (ids != query))
            near = near[allowed]
            if allowed.size > count:
                # Products round differently from differences, so those about as near are measured too.
                slack = 1e-12 * (vector @ vector + sizes.max())
                allowed = allowed[near <= np.partition(near, count - 1)[count - 1] + slack]
            exact = np.sqrt(((points[allowed] - vector) ** 2).sum(axis=1))
            for at in np.lexsort((ids[allowed], exact))[:count]:
                yield query, int(ids[allowed[at]]), int(cells[allowed[at]]), float(exact[at])


def _search(entries: DataFrame, queries: DataFrame, index: MultiIndex, wanted: int, count: int) -> DataFrame:
    """(`query_id`, `rank`, `vec_id`, `score`, `first`, `second`): the nearest of the entries each query reaches.

    The entries of a block come before its queries, which pass by in batches, so
    neither many entries nor many queries of one cell have to fit in memory.
    """
    blocks = F.get(F.array(*map(F.lit, index.blocks().tolist())), F.col("first"))
    rows = entries.select(
        "first", F.pmod(F.xxhash64("vec_id"), blocks).cast("int").alias("block"), F.lit(False).alias("asks"),
        "vec_id", "embedding", F.array("second").alias("seconds"),
    ).unionByName(_aimed(queries, index, wanted).withColumn("asks", F.lit(True)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = None, []
        for batch in batches:
            keys = np.column_stack([batch[name].to_numpy(zero_copy_only=False) for name in ("first", "block", "asks")]).astype(np.int64)
            bounds = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), batch.num_rows]
            for start, end in zip(bounds[:-1], bounds[1:]):
                if start == end:
                    continue
                first, block, asks = keys[start].tolist()
                if group != (first, block):
                    group, held = (first, block), []
                if not asks:
                    held.append(batch.slice(start, end - start))
                elif held:
                    found = list(zip(*_nearest(batch.slice(start, end - start), pa.Table.from_batches(held), count))) or [()] * 4
                    query, entry, second, score = found
                    yield pa.record_batch({
                        "query_id": pa.array(query, pa.int64()), "vec_id": pa.array(entry, pa.int64()),
                        "score": pa.array(score, pa.float64()), "first": pa.array([first] * len(query), pa.int32()),
                        "second": pa.array(second, pa.int32()),
                    })

    laid = rows.repartition("first", "block").sortWithinPartitions("first", "block", "asks")
    found = laid.mapInArrow(search, "query_id long, vec_id long, score double, first int, second int")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _enough(entries: DataFrame, measured: DataFrame, index: MultiIndex, recall: float, count: int) -> int:
    """How many entries a search must look at to find the share `recall` of the true neighbours."""
    everything = int(index.sizes.sum())
    vectors = measured.collect()
    neighbours = _search(entries, measured, index, everything, count).select("query_id", "first", "second").collect()
    if not neighbours:
        return everything
    needed = {}
    first, second = index.distances(np.array([row["embedding"] for row in vectors], dtype=np.float64))
    for row, near, nearer in zip(vectors, first, second):
        order = np.argsort((near[:, None] + nearer).ravel(), kind="stable")
        reached = np.empty(order.size, dtype=np.int64)
        reached[order] = np.cumsum(index.sizes.ravel()[order])
        needed[row["vec_id"]] = reached.reshape(index.sizes.shape)
    reach = [needed[row["query_id"]][row["first"], row["second"]] for row in neighbours]
    return int(np.quantile(reach, recall, method="higher"))


def nearest_neighbours(embeddings: DataFrame, is_query: Column, count: int = 10, recall: float = 0.96) -> DataFrame:
    """(`query_id`, `rank`, `vec_id`, `score`): the `count` nearest other vectors of those where `is_query` holds.

    `score` is the Euclidean distance; ties go to the smaller vec_id. About the
    share `recall` of the true neighbours is found. Left out are rows without an id and vectors that are null, empty, zero, of another length than
    most, or hold a null or non-finite component. Rows that share an id count
    once, with the smallest of their vectors. Of equal vectors only those with
    the smallest ids can be among the nearest, so no others are compared.
    """
    vectors = stored(usable_vectors(embeddings))
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = vectors.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= count + 1).drop("copy")
    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id")
    sample = drawn.limit(TRAINING_VECTORS).select("embedding").toArrow()["embedding"].combine_chunks()
    if not len(sample):
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    centroids = int(np.clip(np.sqrt(vectors.count() / ENTRIES_PER_CELL), 1, MOST_CENTROIDS))
    index = MultiIndex(_matrix(sample), centroids)
    entries = stored(_placed(distinct, index))
    for first, second, rows in entries.groupBy("first", "second").count().collect():
        index.sizes[first, second] = rows
    wanted = _enough(entries, drawn.limit(MEASURED_VECTORS), index, recall, count)
    return _search(entries, vectors.where(is_query), index, wanted, count).select("query_id", "rank", "vec_id", "score")
