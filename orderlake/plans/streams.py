"""Streaming jobs run to completion over a folder: token costs per day and the order intake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans.gold import customers_unique, products_unique
from orderlake.session import scratch_path
from orderlake.sources.tables import table_path
from orderlake.streaming import intake as intake_stream
from orderlake.streaming import token_costs as cost_stream


def table_files(folder: str, name: str) -> str:
    """Path pattern of a table for a stream, whether the table is one file or a folder of part files.

    A stream takes a plain path to be a folder; a pattern may match a file as well.
    """
    path = table_path(folder, name)
    return f"{path[:-1]}[{path[-1]}]"


def daily_token_cost_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream the call records of ``folder`` into per-day totals; returns the final totals.

    ``root`` holds the checkpoint and result versions; running again with the
    same ``root`` resumes where the previous run stopped.
    """
    root = root or scratch_path(spark, "token-cost-stream")
    query = cost_stream.start(spark, table_files(folder, "agent_calls"), f"{root}/results",
                              f"{root}/checkpoint")
    query.awaitTermination()
    return cost_stream.result(spark, f"{root}/results")


def order_intake_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream the extraction answers of ``folder`` through the intake; returns final outcomes."""
    root = root or scratch_path(spark, "intake-stream")
    query = intake_stream.start(spark, table_files(folder, "raw_extractions"), f"{root}/tables",
                                f"{root}/checkpoint", customers_unique(spark, folder),
                                products_unique(spark, folder))
    query.awaitTermination()
    return intake_stream.result(spark, f"{root}/tables")
