"""Sharding by jump consistent hashing (DataFrame functions only)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.frames import free_name, with_running_sum
from orderlake.session import cut_lineage

#: Seed of the order of rows within a shard.
SLOT_SEED = 7


def jump_shard(key: Column, n_shards: int) -> Column:
    """Shard 0 to ``n_shards - 1`` of a key, without a table of shards.

    A key jumps forward through the shard numbers: from shard b its i-th
    pseudo-random number r in (0, 1] takes it to floor((b + 1) / r). The last shard
    before it leaves the range is its own. So with one more shard a key either
    stays or moves to the new shard, and 1 in n + 1 keys moves. Each jump goes at
    least one shard forward, hence ``n_shards`` jumps always suffice. Equal keys
    share a shard; null keys count as equal.
    """
    def jump(state: Column, i: Column) -> Column:
        number = (F.shiftrightunsigned(F.xxhash64(key, i), 33) + 1) / F.lit(float(1 << 31))
        onward = F.struct(state["next"].alias("shard"),
                          F.floor((state["next"] + 1) / number).cast("long").alias("next"))
        return F.when(state["next"] < n_shards, onward).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(n_shards)), start, jump,
                       lambda state: state["shard"].cast("int"))


def assign_shards(df: DataFrame, key: str, n_shards: int) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's gapless position in its shard from 0.

    Slots follow a pseudo-random order, so reading a shard in slot order is
    reading it shuffled. Nothing but the rows decides them: a rerun gives the same
    slots, except that rows equal in every column may trade places.

    Null keys share one shard. Repeated rows each get a slot. Input columns named
    ``shard`` or ``slot`` are replaced; others pass through. An empty table gives
    an empty table. The rows are stored once in the checkpoint folder, because
    numbering reads them again.
    """
    df = df.drop("shard", "slot")
    order = free_name(df, "slot_order")
    content = [c for c, kind in df.dtypes if "map<" not in kind and "variant" not in kind]
    placed = df.select("*", jump_shard(F.col(key), n_shards).alias("shard"),
                       F.xxhash64(F.lit(SLOT_SEED), *content).alias(order))
    placed = placed.withColumn("slot", F.lit(1).cast("long"))
    placed = cut_lineage(placed, "shards")
    one = free_name(placed, "one")
    placed = placed.withColumnRenamed("slot", one)
    return with_running_sum(placed, ["shard"], order, one, "slot").drop(order, one)
