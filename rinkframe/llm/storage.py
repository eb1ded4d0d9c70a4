"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from rinkframe.session import checkpoint_dir

# Removes an execution's shuffle files when it ends.
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """`df` written once as Parquet under the checkpoint folder and read back.

    Later steps read the files, so a lost executor costs a read, not a
    recomputation. Parquet keeps wide intermediates smaller than `checkpoint()`.
    The shuffle files behind the table go as soon as it is written, so the disk
    holds those of one step, not of all.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    before = spark.conf.get(_DROP_SHUFFLES)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
