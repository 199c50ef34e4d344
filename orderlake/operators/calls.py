"""Calls to paid or slow services, each made once and recorded for good.

Requests are dealt to small buckets. A task calls the caller's function for the requests of one
bucket after the other and writes each bucket's answers to the record as soon as it has them, in
a file named after run and bucket. A task that has to run again finds those files and calls
only for what is missing; so does a new run after a failure, over the whole record.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.session import cut_lineage
from orderlake.sinks.named_files import open_folder

RECORD_SCHEMA = "request_id string, answer string, error string"
#: Requests whose answers are written together: so many calls a lost task repeats at most.
BUCKET = 10


def request_id(*arguments: str, kind: str = "") -> Column:
    """Digest of what a request asks; null if every argument is null."""
    columns = F.struct(F.lit(kind).alias("kind"), *arguments)
    return F.when(F.coalesce(*[F.col(a).cast("string") for a in arguments]).isNotNull(),
                  F.sha2(F.to_json(columns, {"ignoreNullFields": "false"}), 256))


def recorded(spark: SparkSession, record: str) -> DataFrame:
    """Every request ever made: ``request_id``, its ``answer`` or last seen ``error``, and the number of ``calls``."""
    fs, folder = open_folder(record)
    fs.create_dir(folder)
    rows = spark.read.schema(RECORD_SCHEMA).option("recursiveFileLookup", "true").parquet(record)
    return rows.groupBy("request_id").agg(
        F.max_by(F.struct("answer", "error"), F.struct(F.col("error").isNull(), "error")).alias("best"),
        F.count(F.lit(1)).cast("int").alias("calls")).select("request_id", "best.*", "calls")


def call_once(requests: DataFrame, arguments: list[str], call: Callable[..., str], record: str, kind: str = "",
              bucket: int = BUCKET, partitions: int | None = None) -> DataFrame:
    """Call ``call(*arguments)`` for each distinct request without a recorded answer; return the whole record.

    ``requests`` has one column per argument; rows with equal arguments are one request, and
    rows without any are none. An exception is recorded as the request's ``error``, and a later
    run asks again. ``kind`` tells requests of different functions apart. ``record`` is a folder
    that all machines share. ``partitions`` calls run at a time, by default one per core.
    With speculative execution two tasks may make the same call.
    """
    spark = requests.sparkSession
    asked = requests.select(request_id(*arguments, kind=kind).alias("request_id"), *arguments).where(
        F.col("request_id").isNotNull()).dropDuplicates(["request_id"])
    answered = recorded(spark, record).where(F.col("error").isNull()).select("request_id")
    open_ = cut_lineage(asked.join(answered, "request_id", "left_anti"), "open-requests")
    n_buckets = max(1, math.ceil(open_.count() / bucket))
    run = uuid.uuid4().hex

    def work(key: tuple, batch: pd.DataFrame) -> pd.DataFrame:
        fs, root = open_folder(record)
        path = f"{root}/{run}/{key[0]}.parquet"
        if fs.get_file_info(path).is_file:  # an earlier attempt of this task got this far
            return pd.DataFrame({"calls": [0]})
        answers, errors = [], []
        for row in batch[arguments].itertuples(index=False):
            try:
                answers.append(call(*row))
                errors.append(None)
            except Exception as err:
                answers.append(None)
                errors.append(f"{type(err).__name__}: {err}")
        table = pa.table({"request_id": pa.array(batch["request_id"], pa.string()), "answer": pa.array(answers, pa.string()),
                          "error": pa.array(errors, pa.string())})
        fs.create_dir(f"{root}/{run}")
        unfinished = f"{root}/{run}/_{key[0]}-{uuid.uuid4().hex}"
        pq.write_table(table, unfinished, filesystem=fs)
        fs.move(unfinished, path)
        return pd.DataFrame({"calls": [len(batch)]})

    dealt = open_.withColumn("bucket", F.pmod(F.xxhash64("request_id"), F.lit(n_buckets))).repartition(
        partitions or spark.sparkContext.defaultParallelism, "bucket")
    dealt.groupBy("bucket").applyInPandas(work, "calls long").write.format("noop").mode("overwrite").save()
    return recorded(spark, record)
