"""Links inside buckets of look-alike items, and the components they form.

Near copies come in groups of thousands, where all pairs would be millions of
rows. What deduplication needs is which items hang together, so a bucket gives
a spanning forest of its links: at most one row less than it has items.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkframe.llm.storage import stored

# near(node, rest) tells which of the items numbered `rest` link to item `node`.
Near = Callable[[int, np.ndarray], np.ndarray]


def spanning_forest(size: int, near: Near) -> list[tuple[int, int]]:
    """Links that connect the same items as all links among `size` items do.

    Each item found leaves the rest for good, so a dense group costs about as
    many comparisons as it has items.
    """
    links: list[tuple[int, int]] = []
    rest, queue = np.arange(size), []
    while rest.size:
        if queue:
            node = queue.pop()
        else:
            node, rest = int(rest[0]), rest[1:]
        if not rest.size:
            break
        hit = near(node, rest)
        found = rest[hit].tolist()
        if found:
            links.extend((node, other) for other in found)
            queue.extend(found)
            rest = rest[~hit]
    return links


def bits_apart(prints: np.ndarray, other: np.ndarray) -> np.ndarray:
    """In how many bits `prints`, of one or several integers each, differ from `other`."""
    differing = np.bitwise_count(prints ^ other)
    return differing if prints.ndim == 1 else differing.sum(axis=-1)


def near_prints_forest(prints: np.ndarray, max_bits: int, near: Near) -> list[tuple[int, int]]:
    """`spanning_forest` of fingerprints, for a `near` that only holds within `max_bits` bits.

    Most fingerprints of a bucket have no other that near; comparing all at once
    sets them aside before the search goes item by item.
    """
    close = [
        np.count_nonzero(bits_apart(prints, prints[at:at + 256, None]) <= max_bits, axis=1) > 1
        for at in range(0, len(prints), 256)
    ]
    kept = np.flatnonzero(np.concatenate(close))
    links = spanning_forest(kept.size, lambda node, rest: near(int(kept[node]), kept[rest]))
    return [(int(kept[a]), int(kept[b])) for a, b in links]


def near_pairs(prints: np.ndarray, bounds: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of all pairs of fingerprints within `max_bits` bits in the same group; `bounds` are the groups' first rows.

    Pairs with equally many rows between them come together, neighbours first,
    so thousands of small groups are searched at once.
    """
    sizes = np.diff(np.append(bounds, len(prints)))
    ends, rows, apart = np.repeat(np.cumsum(sizes), sizes), np.arange(len(prints)), 1
    while (rows := rows[rows + apart < ends[rows]]).size:
        hit = rows[bits_apart(prints[rows], prints[rows + apart]) <= max_bits]
        if hit.size:
            yield hit, hit + apart
        apart += 1


def groups(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...] = ("bucket", "cell")) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups, from rows sorted by `keys`, with the bounds of each group."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table]).combine_chunks()
        if not table.num_rows:
            continue
        change = np.zeros(table.num_rows - 1, dtype=bool)
        for key in keys:
            values = table[key].to_numpy()
            change |= values[1:] != values[:-1]
        bounds = np.concatenate([[0], np.flatnonzero(change) + 1])
        held = table.slice(bounds[-1])
        if bounds.size > 1:
            yield table.slice(0, bounds[-1]), bounds
    if held is not None and held.num_rows:
        yield held, np.array([0, held.num_rows])


def in_bounded_groups(
    postings: DataFrame, item: str, block_rows: int = 2048, counted: DataFrame | None = None, sides: bool = False
) -> DataFrame:
    """`postings` with a `cell`, laid out so that each (`bucket`, `cell`) is one run of rows.

    A bucket of up to `block_rows` rows is one cell. A larger one is cut into
    blocks by a hash of `item`, and every two blocks share a cell: no group is
    unbounded, and any two rows of a bucket meet. Buckets of one row are left
    out. The plan of `postings` is run twice, so it should start from stored rows;
    `counted` may give the same buckets by a shorter plan for the first time.
    Rows of one block are together in all its cells. With `sides`, two rows have
    a different `side` in just one cell, where it is enough to compare them.
    """
    sizes = (postings if counted is None else counted).groupBy("bucket").agg(F.count("*").alias("rows")).where("rows > 1")
    met = F.expr("transform(sequence(0, blocks - 1), b -> least(own, b) * blocks + greatest(own, b))")
    cells = (
        postings.join(sizes, "bucket")
        .withColumn("blocks", F.ceil(F.col("rows") / block_rows))
        .withColumn("own", F.pmod(F.xxhash64(item), F.col("blocks")))
        .withColumn("cell", F.explode(met))
    )
    if sides:
        alone = F.col("cell") == F.col("own") * (F.col("blocks") + 1)
        cells = cells.withColumn("side", F.when(alone, F.xxhash64(item)).otherwise(F.col("own")))
    return cells.drop("rows", "blocks", "own").repartition("bucket", "cell").sortWithinPartitions("bucket", "cell")


def bucket_links(
    postings: DataFrame,
    find_links: Callable[[dict[str, np.ndarray]], list[tuple[int, int]]],
    block_rows: int = 2048,
) -> DataFrame:
    """Spanning links (`bucket`, `left`, `right`) within each bucket of `postings`.

    `postings` holds `bucket` and `node`, both long, and whatever `find_links`
    compares; it gets the columns of one group as arrays.
    """
    compared = [name for name in postings.columns if name != "bucket"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in groups(batches):
            columns = {name: table[name].to_numpy() for name in compared}
            buckets = table["bucket"].to_numpy()
            within, left, right = [], [], []
            for start, end in zip(bounds[:-1], bounds[1:]):
                if end - start > 1:
                    group = {name: column[start:end] for name, column in columns.items()}
                    for a, b in find_links(group):
                        within.append(buckets[start])
                        left.append(group["node"][a])
                        right.append(group["node"][b])
            yield pa.record_batch({name: pa.array(ids, pa.int64()) for name, ids in (("bucket", within), ("left", left), ("right", right))})

    return in_bounded_groups(postings, "node", block_rows).mapInArrow(search, "bucket long, left long, right long")


def connected_components(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """The smallest node (`component`) that each linked `node` hangs together with.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest neighbour it knows.
    Both are grouped minimums and joins, so a node with very many links is
    combined before the shuffle. Nodes without links are not in the result.
    """
    edges = stored(
        links.where("left != right")
        .select(F.greatest("left", "right").alias("high"), F.least("left", "right").alias("low"))
        .distinct()
    )
    before = None
    for _ in range(max_rounds):
        both = edges.select("high", "low").union(edges.select(F.col("low"), F.col("high"))).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        edges = (
            both.where("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        )
        least = edges.groupBy("high").agg(F.min("low").alias("least"))
        edges = stored(
            edges.join(least, "high")
            .select(F.explode(F.array(
                F.struct(F.col("high"), F.col("least").alias("low")),
                F.struct(F.col("low").alias("high"), F.col("least").alias("low")),
            )).alias("edge"))
            .select("edge.*").where("high != low").distinct()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = now
    raise RuntimeError(f"components still change after {max_rounds} rounds")
