"""Helpers shared by the corpus operators."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"
#: Java regular expression for one such character, and for one other character.
BLANK_CLASS = r"[\x20\x09-\x0D]"
WORD_CLASS = r"[^\x20\x09-\x0D]"


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def words(text: Column) -> Column:
    """The blank-separated words of a text; null and blank texts have none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, BLANK_CLASS + "+"))


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def with_running_sum(df: DataFrame, groups: list[str], order: str, value: str, out: str,
                     ties: list[str] = (), rows_per_block: int = 1_000_000) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the earlier rows of each group.

    ``order`` names a column of uniformly spread 64-bit hashes; rows are taken in
    its order, then by ``ties``. A group may hold any share of all rows: it is cut
    into blocks by the hash's leading bits, block totals give each block's start,
    and only the rows of one block meet in one task. ``df`` is read three times, so
    it should be a stored table of narrow rows.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(df.count() / rows_per_block, 4 * parts)
    bits = max(1, math.ceil(math.log2(blocks)))
    block, start = free_name(df, "block"), free_name(df, "block_start")
    df = df.withColumn(block, F.shiftrightunsigned(F.col(order), 64 - bits))
    keys = [*groups, block]
    # The leading bits of a signed hash put the negative half last; any fixed order will do.
    before = Window.partitionBy(*groups).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(*keys).agg(F.sum(value).alias(start)).withColumn(
        start, F.coalesce(F.sum(start).over(before), F.lit(0)))
    within = Window.partitionBy(*keys).orderBy(
        order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    left = df.withColumn(out, F.coalesce(F.sum(value).over(within), F.lit(0))).alias("l")
    right = totals.alias("r")
    same = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys]
    kept = [F.col(f"l.{c}") for c in df.columns if c != block]
    return left.join(right, same).select(
        *kept, (F.col(f"l.{out}") + F.col(f"r.{start}")).cast("long").alias(out))
