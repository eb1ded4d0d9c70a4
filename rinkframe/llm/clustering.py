"""k-means with whole numbers, so that every run gives exactly the same clusters.

Each vector keeps its dot product with every centroid. When centroids move, only
the components that changed are multiplied again, and the sums stay exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkframe.llm.storage import stored

# Whole components up to this size keep all sums of products exact in doubles.
LARGEST = 1 << 20
CLUSTERED = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def whole_vectors(embeddings: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """(`vec_id`, `parts`) of the usable vectors, each component times `scale` and rounded down."""
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = (F.size("embedding") == dimensions) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) <= LARGEST)
    )
    return embeddings.where(usable).select(F.col("vec_id").cast("long"), parts.cast("array<int>").alias("parts"))


def _assigned(vectors: DataFrame, moves: np.ndarray, centroids: np.ndarray) -> DataFrame:
    """`vectors` with dot products brought up to date by `moves`, and their nearest centroid and its distance."""
    changed = np.flatnonzero(moves.any(axis=0))
    steps, lengths = moves[:, changed].T.astype(np.float64), (centroids * centroids).sum(axis=1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch["parts"].flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.float64)
            dots = batch["dots"].flatten().to_numpy().reshape(batch.num_rows, -1)
            dots = dots + (parts[:, changed] @ steps).astype(np.int64)
            distances = lengths - 2 * dots
            nearest = distances.argmin(axis=1)
            own = (parts * parts).sum(axis=1).astype(np.int64)
            offsets = pa.array(np.arange(0, dots.size + 1, dots.shape[1], dtype=np.int32))
            yield pa.record_batch({
                "vec_id": batch["vec_id"], "parts": batch["parts"],
                "dots": pa.ListArray.from_arrays(offsets, pa.array(dots.ravel())),
                "cluster": pa.array(nearest.astype(np.int32)),
                "distance": pa.array(own + distances[np.arange(nearest.size), nearest]),
            })

    return vectors.select("vec_id", "parts", "dots").mapInArrow(
        assign, "vec_id long, parts array<int>, dots array<long>, cluster int, distance long"
    )


def centroid_clusters(
    embeddings: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64, seed: int = 1
) -> DataFrame:
    """(`vec_id`, `cluster`, `distance`, `cluster_inertia`, `inertia`, `centroid_sha256`) per usable vector.

    Distances are squared and between whole-number vectors; ties go to the
    smaller cluster number. Starts from the vectors whose ids hash lowest, so
    with fewer vectors than `clusters` each begins as its own. Left out are
    vectors that are null, have another number of `dimensions`, or hold a
    component that is null, not finite or over 2^20 once scaled. Repeated rows
    count each time; a null vec_id hashes like empty text.
    """
    vectors = whole_vectors(embeddings, dimensions, scale)
    start = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(start, "parts").limit(clusters).select("parts").collect()
    if not first:
        return embeddings.sparkSession.createDataFrame([], CLUSTERED)
    centroids = np.array([row["parts"] for row in first], dtype=np.int64)
    # Every dot product with a centroid at zero is zero.
    moves, table = centroids, vectors.withColumn("dots", F.array_repeat(F.lit(0).cast("long"), len(first)))
    for step in range(rounds + 1):
        table = stored(_assigned(table, moves, centroids))
        if step < rounds:
            before, centroids = centroids, centroids.copy()
            totals = table.groupBy("cluster").agg(F.count("*"), *[F.sum(F.get("parts", F.lit(at))) for at in range(dimensions)])
            for number, rows, *sums in totals.collect():
                centroids[number] = np.array(sums) // rows
            moves = centroids - before
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    inertia = dict(table.groupBy("cluster").agg(F.sum("distance")).collect())
    summary = [(number, inertia.get(number, 0), sum(inertia.values()), digest) for number, digest in enumerate(digests)]
    described = table.sparkSession.createDataFrame(
        summary, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    )
    return table.join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
