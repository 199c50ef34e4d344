"""Mixing sources to target weights by Sainte-Laguë quotas (DataFrame functions only)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.frames import free_name, with_running_sum
from orderlake.session import cut_lineage

#: Shards that the mix is dealt to.
MIX_SHARDS = 16
#: Seed of the order in which a source gives its documents.
ORDER_SEED = 11


def with_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target``: words to take from each source (columns ``size``, ``weight``).

    Together the sources give ``share`` times their total size, in proportion to their
    weights. None gives more than ``max_epochs`` times its own size; what is then
    missing comes from the others, again by weight. A source is full exactly when
    all sources, each taking weight times its own full level, stay within the total.
    """
    everything, level = Window.partitionBy(), F.col("limit") / F.col("weight")
    upto = Window.orderBy("level")
    return (
        sources.withColumn("limit", F.col("size") * F.lit(float(max_epochs))).withColumn("level", level)
        .withColumn("total", F.sum("size").over(everything) * F.lit(float(share)))
        .withColumn("at_level", F.sum("limit").over(upto) + F.col("level") * (
            F.sum("weight").over(everything) - F.sum("weight").over(upto)))
        .withColumn("full", F.col("at_level") <= F.col("total"))
        .withColumn("left", F.col("total") - F.coalesce(
            F.sum(F.when(F.col("full"), F.col("limit"))).over(everything), F.lit(0.0)))
        .withColumn("open", F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything))
        .withColumn("target", F.when(F.col("full"), F.col("limit"))
                    .otherwise(F.col("weight") * F.col("left") / F.col("open")))
        .drop("limit", "level", "total", "at_level", "full", "left", "open"))


def with_quotas(sources: DataFrame, blocks: int, shards: int) -> DataFrame:
    """Add ``quotas``: for each shard, how many blocks each source has given by its end.

    Blocks go one by one to the source with the highest quotient target / (2k + 1),
    k being the blocks that it already has; the first ``blocks / shards`` make up the
    first shard, and so on. Seats that are certain at a slightly too high price per
    block are counted at once; only the last ones, at most two per source, are ranked.
    """
    v, k = F.col("target"), F.col("upto")
    by_house = Window.partitionBy("upto")
    houses = sources.withColumn("upto", F.explode(F.array(
        *[F.lit(blocks * (i + 1) // shards) for i in range(shards)])))
    seats = lambda price: F.floor(v / price + 0.5)
    total, half = F.sum("target").over(by_house), F.count(F.lit(1)).over(by_house) / 2
    houses = houses.withColumn("sure", F.when((k > half) & (total > 0), seats(total / (k - half)))
                               .otherwise(0)).withColumn(
        "possible", F.when(total > 0, seats(total / (k + half))).otherwise(0))
    houses = houses.withColumn("open", k - F.sum("sure").over(by_house))
    ranked = houses.withColumn("seat", F.explode_outer(F.when(
        F.col("possible") > F.col("sure"), F.sequence(F.col("sure"), F.col("possible") - 1))))
    best = by_house.orderBy((v / (2 * F.col("seat") + 1)).desc_nulls_last(), "rank")
    won = F.col("seat").isNotNull() & (F.row_number().over(best) <= F.col("open"))
    counted = ranked.withColumn("won", won.cast("long")).groupBy(*sources.columns, "upto").agg(
        (F.first("sure") + F.sum("won")).alias("n"))
    return counted.groupBy(*sources.columns).agg(F.transform(
        F.sort_array(F.collect_list(F.struct("upto", "n"))), lambda x: x["n"]).alias("quotas"))


def mix_sources(df: DataFrame, group: str, order: str, size: str, weights: list[float],
                share: float = 1.5, max_epochs: int = 2, whole: bool = False) -> DataFrame:
    """How many words of each document the mix takes.

    ``df`` has one narrow row per document. Sources, in code point order with null
    last, get the ``weights`` in turn. A source's documents, in seeded order, form one
    stream of words. The source gives as many words as its quota says, from the front
    of that seeded stream, and starts again at its end. So at most one document of a
    source is taken in part: its first words. Quotas are dealt word by word, so a small
    source gets its share however large the others are.

    With ``whole``, that last document is taken whole if at least half of it is due, or if
    the source would otherwise give nothing, and else not at all.

    Adds ``source_size``, ``target``, ``taken`` (words, repeats counted),
    ``last_part`` (words of the last, partial reading of the document) and
    ``mix_shard`` (the shard that gets the document's first word; null if none is
    taken). Input columns of these names are replaced. Null sizes count as 0, and an
    empty table gives an empty one. Equal rows are interchangeable.
    """
    added = ["source_size", "target", "taken", "last_part", "mix_shard"]
    df = df.drop(*added)
    start, place = free_name(df, "start"), free_name(df, "place")
    df = df.withColumn(size, F.coalesce(F.col(size), F.lit(0)).cast("long"))
    df = cut_lineage(df.withColumn(place, F.xxhash64(F.lit(ORDER_SEED), order, size)), "mix")
    choice = F.array(*[F.lit(float(w)) for w in weights])
    sources = (df.groupBy(F.col(group).alias("source")).agg(F.sum(size).alias("size"))
               .withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
               .withColumn("weight", F.get(choice, (F.col("rank") - 1) % len(weights))))
    sources = with_targets(cut_lineage(sources, "sources"), share, max_epochs)
    sources = cut_lineage(sources, "targets")
    total = sources.agg(F.sum("target")).first()[0] or 0.0
    blocks = max(round(total), 1)
    sources = cut_lineage(with_quotas(sources, blocks, MIX_SHARDS).withColumn("block", F.lit(total / blocks)).select(
        F.struct("source", "size", "target", "block", "quotas").alias("s")), "quotas")

    placed = with_running_sum(df, [group], place, size, start, ties=[order])
    q, at, n = F.col("s"), F.col(start), F.col(size)
    given = F.least(F.round(F.element_at(q["quotas"], -1) * q["block"]).cast("long"), max_epochs * q["size"])
    rounds = F.when(q["size"] > 0, F.floor(given / q["size"])).otherwise(0)
    part = F.least(F.greatest(given - rounds * q["size"] - at, F.lit(0)), n)
    if whole:
        only = (rounds == 0) & (at == 0)
        part = F.when((part > 0) & (only | (2 * part >= n)), n).otherwise(0)
    taken = (rounds * n + part).cast("long")
    joined = placed.join(sources, F.col(group).eqNullSafe(F.col("s.source")))
    shard = F.size(F.filter(q["quotas"], lambda x: x * q["block"] <= at))
    return joined.select(
        *df.drop(place).columns, q["size"].alias("source_size"), q["target"].alias("target"),
        taken.alias("taken"), part.cast("long").alias("last_part"),
        F.when(taken > 0, F.least(shard, F.lit(MIX_SHARDS - 1))).alias("mix_shard"))
