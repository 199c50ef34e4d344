"""Running model usage and cost per UTC day and agent, as call records arrive.

Redelivered call records are dropped by Spark's streaming de-duplication on
``call_id``; its state lives in the checkpoint, so a record seen before a
restart is still recognised after it. Each micro-batch aggregates only its
first-seen calls and adds them to the previous version of the per-day table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake import config, schemas
from orderlake.functions.dates import utc_day
from orderlake.operators.costs import COST_TYPE, call_cost
from orderlake.streaming.versions import read_latest, read_version, state_on_disk, write_version

RESULT_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("agente", T.StringType()),
    T.StructField("calls", T.LongType()),
    T.StructField("input_tokens", T.LongType()),
    T.StructField("output_tokens", T.LongType()),
    T.StructField("cost_usd", T.DecimalType(20, 8)),
])


def daily_totals(calls: DataFrame, input_rate: str = config.INPUT_RATE_PER_MILLION,
                 output_rate: str = config.OUTPUT_RATE_PER_MILLION) -> DataFrame:
    """Calls, tokens and cost per UTC day and agent of already distinct call records."""
    return (
        calls.withColumn("day", utc_day(F.col("called_at")))
        .withColumn("_cost", call_cost(F.col("input_tokens"), F.col("output_tokens"), input_rate, output_rate))
        .groupBy("day", "agente")
        .agg(F.count(F.lit(1)).alias("calls"), F.sum("input_tokens").alias("input_tokens"),
             F.sum("output_tokens").alias("output_tokens"), F.sum("_cost").alias("cost_usd"))
    )


def merge_totals(previous: DataFrame, new: DataFrame) -> DataFrame:
    """Add new per-day totals to the previous ones (null sums stay null only if all are null)."""
    both = previous.unionByName(new.select(*RESULT_SCHEMA.fieldNames()))
    return both.groupBy("day", "agente").agg(
        F.sum("calls").cast("bigint").alias("calls"),
        F.sum("input_tokens").cast("bigint").alias("input_tokens"),
        F.sum("output_tokens").cast("bigint").alias("output_tokens"),
        F.sum("cost_usd").cast(COST_TYPE).alias("cost_usd"))


def start(spark: SparkSession, source: str, results: str, checkpoint: str, glob: str | None = None,
          max_files_per_trigger: int | None = None):
    """Start the stream over Parquet call records in ``source``; process what is there and stop."""
    reader = spark.readStream.schema(schemas.AGENT_CALL_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    calls = reader.parquet(source).dropDuplicates(["call_id"])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        previous = read_version(batch.sparkSession, results, batch_id - 1, RESULT_SCHEMA)
        write_version(merge_totals(previous, daily_totals(batch)), results, batch_id)

    # The ids of all calls ever seen don't fit in memory: keep them on disk.
    with state_on_disk(spark):
        return (calls.writeStream.foreachBatch(upsert).outputMode("append")
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def result(spark: SparkSession, results: str) -> DataFrame:
    """The current per-day totals: the latest version written by the stream."""
    return read_latest(spark, results, RESULT_SCHEMA)
