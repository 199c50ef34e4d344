"""Received document files read as binary rows.

A landing folder holds one sub-folder per document id with the received file
inside. Spark's ``binaryFile`` source lists and reads the files in parallel;
the glob filter keeps only document files. The list of files goes to the driver, so
it leaves out where each file's blocks are stored, a third of its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Setting that makes Spark list files without the places of their blocks.
NO_LOCATIONS = "spark.sql.sources.ignoreDataLocality"


def read_document_files(spark: SparkSession, folder: str, glob: str = "*.pdf") -> DataFrame:
    """One row per matching file: document_id (parent folder), file_name, n_bytes, content."""
    before = spark.conf.get(NO_LOCATIONS)
    spark.conf.set(NO_LOCATIONS, "true")
    try:
        files = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", glob)
            .option("recursiveFileLookup", True)
            .load(folder)
        )
    finally:
        spark.conf.set(NO_LOCATIONS, before)
    parent = F.element_at(F.split(F.col("path"), "/"), -2)
    return files.select(
        F.try_url_decode(parent).alias("document_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("length").cast("bigint").alias("n_bytes"),
        F.col("content"),
    )
