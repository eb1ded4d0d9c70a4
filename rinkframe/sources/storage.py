"""Writing tables: partition-scoped overwrite and existence checks.

Parquet has no MERGE, so an upsert is expressed as: compute the new content
of the partitions a batch touches, cut the lineage (the new content may be
derived from the very files it replaces), then overwrite exactly those
partitions with dynamic partition overwrite. Spark's commit protocol swaps a
partition in only when the job commits, so a stopped job leaves the previous
version readable and a rerun completes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rinkframe.session import checkpoint_dir


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when the path exists on its file system and is a folder."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_cols: list[str],
    cut_lineage: bool = False,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Replace only the partitions present in `df` under `path`.

    With `cut_lineage` the content is first written to the session's reliable
    checkpoint folder, so it may be computed from the partitions it replaces.
    Rows are clustered by the partition columns first, so each partition is
    written by few tasks instead of every task writing a small file into it;
    adaptive execution splits a partition that is too large for one task.
    """
    if cut_lineage:
        checkpoint_dir(df.sparkSession)
        df = df.checkpoint(eager=True)
    writer = (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
    )
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.format(fmt).save(path)


def overwrite_table(df: DataFrame, path: str, cut_lineage: bool = False) -> None:
    """Replace a whole unpartitioned table."""
    if cut_lineage:
        checkpoint_dir(df.sparkSession)
        df = df.checkpoint(eager=True)
    df.write.mode("overwrite").parquet(path)
