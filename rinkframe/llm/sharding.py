"""Contiguous shards of nearly equal size in bytes.

Rows are put in doc_id order over many partitions. The partitions' byte totals
give each one its offset, so that every row knows its place on the global byte
axis without any task seeing more than its own part; equal cuts of that axis
are the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkframe.llm.storage import stored


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """(`doc_id`, `size`, `text_crc32`, `shard`, `slot`) per row of `docs`.

    `size` is the text's UTF-8 bytes plus one; a null text has none and the
    checksum of no bytes. A row belongs to the shard in which its first byte
    lies; `slot` counts the rows of a shard from 0. Repeated doc_ids are ties
    and stand side by side, a null doc_id comes first.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.monotonically_increasing_id().alias("tie"),
    )
    ranged = stored(rows.repartitionByRange("doc_id", "tie").withColumn("part", F.spark_partition_id()))
    totals = ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    # One row for each partition, so this window is small however many documents there are.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy(F.lit(1))).alias("all_bytes"),
    )
    order = Window.partitionBy("part").orderBy("doc_id", "tie")
    placed = (
        ranged.withColumn("bytes_in_part", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .withColumn("row_in_part", F.row_number().over(order) - 1)
        .join(F.broadcast(offsets), "part")
        .withColumn("shard", F.expr(f"cast((bytes_before + bytes_in_part) * {shards} div all_bytes as int)"))
        .withColumn("place", F.col("rows_before") + F.col("row_in_part"))
    )
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )


def write_shards(docs: DataFrame, path: str, shards: int = 16) -> None:
    """`docs` written under `path`, one folder for each shard, in order within a shard.

    Needs unique doc_ids. A shard is spread over the tasks that hold its range.
    """
    placed = assign_shards(docs.select("doc_id", "text"), shards).select(F.col("doc_id").alias("_id"), "shard", "slot")
    joined = docs.join(placed, docs["doc_id"].eqNullSafe(placed["_id"])).drop("_id")
    joined.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
