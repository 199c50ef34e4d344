"""Incremental order intake: model answers processed as they land, once each.

The stream keeps the latest answer of every document (the greatest ``response_id`` wins,
whenever it arrives) as keyed state in its checkpoint. A micro-batch reads and changes only
the documents that it has answers for: those whose latest answer it brought go through
parsing, routing, validation and repair, and their outcomes are added as the batch's own
version. Silver and review rows are added for documents seen for the first time. A replayed
batch rewrites its own version, so a restart neither skips nor doubles a row.
``received_at`` plays no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake import config, schemas
from orderlake.operators import outcomes, responses, validation
from orderlake.operators.repair import validate_and_repair
from orderlake.session import cut_lineage
from orderlake.sinks.writers import write_table
from orderlake.streaming.versions import read_newest, state_on_disk, write_version

OUTCOME_SCHEMA = T.StructType([
    T.StructField("document_id", T.StringType()),
    T.StructField("route", T.StringType()),
    T.StructField("first_status", T.StringType()),
    T.StructField("final_status", T.StringType()),
    T.StructField("correction_status", T.StringType()),
    T.StructField("exported", T.BooleanType()),
    T.StructField("queued", T.BooleanType()),
])


def latest_answers(answers: DataFrame) -> DataFrame:
    """The latest answer of each document of a stream, with the times of the micro-batches it was seen in.

    ``arrived_at`` is the batch that brought the latest answer; a redelivery doesn't change it.
    """
    rows = answers.select(*responses.RAW_COLUMNS, F.current_timestamp().alias("batch_at"))
    first = F.struct("response_id", (-F.unix_micros("batch_at")).alias("earlier"))
    return rows.groupBy("document_id").agg(
        F.max_by(F.struct("response_id", "file_name", "received_at", "raw_text", F.col("batch_at").alias("arrived_at")),
                 first).alias("answer"),
        F.min("batch_at").alias("first_seen"), F.max("batch_at").alias("last_seen"),
    ).select("document_id", "answer.*", "first_seen", "last_seen")


def process_batch(latest: DataFrame, batch_id: int, root: str, customers_unique: DataFrame,
                  products_unique: DataFrame, max_attempts: int = config.MAX_REPAIR_ATTEMPTS) -> None:
    """Add the outcomes of the documents whose latest answer came with this micro-batch."""
    changed = cut_lineage(latest.where(F.col("arrived_at") == F.col("last_seen")), "stream-answers")
    first_seen = changed.where(F.col("first_seen") == F.col("last_seen")).select("document_id")
    routed = cut_lineage(responses.routed_latest(changed), "stream-routed")
    orders, lines = validation.order_state(routed)
    repairs = validate_and_repair(orders, lines, customers_unique, products_unique, max_attempts)
    write_version(outcomes.intake_outcomes(routed, repairs).select(*OUTCOME_SCHEMA.fieldNames()),
                  f"{root}/outcomes", batch_id)

    silver = outcomes.silver_tables(repairs).join(first_seen, "document_id", "left_semi")
    write_table(silver, f"{root}/silver/batch={batch_id}")
    review = outcomes.review_queue(routed, repairs, max_attempts).join(first_seen, "document_id", "left_semi")
    write_table(review, f"{root}/review_queue/batch={batch_id}")


def start(spark: SparkSession, source: str, root: str, checkpoint: str, customers_unique: DataFrame,
          products_unique: DataFrame, glob: str | None = None, max_files_per_trigger: int | None = None,
          max_attempts: int = config.MAX_REPAIR_ATTEMPTS):
    """Start the intake stream over Parquet answer files in ``source``; process what is there and stop."""
    reader = spark.readStream.schema(schemas.RAW_EXTRACTION_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    answers = reader.parquet(source)

    def sink(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id, root, customers_unique, products_unique, max_attempts)

    # Answers of all documents don't fit in memory: keep the state on disk.
    with state_on_disk(spark):
        return (latest_answers(answers).writeStream.foreachBatch(sink).outputMode("update")
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def result(spark: SparkSession, root: str) -> DataFrame:
    """The current outcome per document: what the last batch that changed it wrote."""
    return read_newest(spark, f"{root}/outcomes", OUTCOME_SCHEMA, "document_id")
