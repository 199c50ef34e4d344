"""Versioned result tables written by ``foreachBatch`` sinks.

Micro-batch ``n`` reads version ``n - 1`` of a result table and writes
version ``n`` (folder ``v=<n>``) with ``mode("overwrite")``. A batch that is
replayed after a restart reads the same input version and overwrites its own
output version, so the sink is idempotent per batch id and never processes a
row twice into the results.

A version may also hold only the keys that its batch changed; ``read_newest``
then takes each key from the last version that has it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def version_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/v={batch_id}"


def read_version(spark: SparkSession, root: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """The result table as written by batch ``batch_id``; empty before the first batch."""
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, batch_id))


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(version_path(root, batch_id))


def latest_version(spark: SparkSession, root: str) -> int:
    """Highest version written under ``root``, or -1 when there is none."""
    try:
        row = spark.read.parquet(root).agg(F.max("v").alias("v")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return -1
    return -1 if row is None or row["v"] is None else int(row["v"])


def read_latest(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    return read_version(spark, root, latest_version(spark, root), schema)


def read_newest(spark: SparkSession, root: str, schema: T.StructType, key: str) -> DataFrame:
    """Each key's row from the highest version that holds it; empty before the first batch."""
    try:
        rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("v", T.LongType())])).parquet(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return rows.groupBy(key).agg(F.max_by(F.struct(*schema.fieldNames()), "v").alias("row")).select("row.*")


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streaming queries started within keep their state in RocksDB, which spills to local disk.

    Their checkpoints hold a copy of it, so a lost executor loses nothing.
    """
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)
