"""From raw documents to shuffled training shards.

``run`` cleans the documents, keeps one of each group of near duplicates, removes those
that quote the benchmark, mixes the sources by weight and deals the result to shards.
Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import decontamination, mixing, quality, sharding, simhash
from orderlake.llm.frames import free_name, words
from orderlake.llm.queries import N_SHARDS, SOURCE_WEIGHTS, table
from orderlake.session import scratch_path


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and failed lines from the others."""
    return quality.drop_rejected(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage, whether or not their id is null or repeated."""
    row = free_name(docs, "row")
    told_apart = docs.withColumn(row, F.struct("doc_id", F.xxhash64("text")))
    found = decontamination.find_passages(told_apart, table(spark, sf_dir, "benchmark"), key=row)
    return told_apart.join(found.filter(F.size("spans") > 0).select(row), row, "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source what its weight calls for, to the nearest whole document.

    A document that is taken more than once is repeated.
    """
    sized = docs.select("source", "doc_id", F.size(words(F.col("text"))).alias("size"), F.struct("*").alias("row"))
    mixed = mixing.mix_sources(sized, "source", "doc_id", "size", SOURCE_WEIGHTS, whole=True)
    return mixed.filter("taken > 0").select("row", F.explode(F.sequence(
        F.lit(1), (F.col("taken") / F.col("size")).cast("int")))).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its shard and its place in it."""
    return sharding.assign_shards(docs, "doc_id", N_SHARDS)


STAGES = [("quality rules", clean), ("near duplicates", drop_copies), ("decontamination", drop_leaks),
          ("source mix", mix), ("shards", shard)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, stage.__name__)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
