"""Measures over the star schema.

Revenue is summed in decimal and turned into a double last, so totals do not
depend on the order in which partitions are added. Unmatched keys stay in as
their own group, so every breakdown adds up to the fact's total revenue.
Ranks and shares are computed on the aggregated rows, whose number is bounded
by the calendar or the category list; top-N uses Spark's distributed
``orderBy().limit()``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import cut_lineage

MONEY = "decimal(30,8)"


def _revenue(col="Importo_Riga"):
    """Sum of a double amount column, exact in decimal, null when all are null."""
    return F.sum(F.col(col).cast(MONEY))


def _ratio(num, den):
    """num / den as a double, null when den is zero or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _order_key():
    return F.struct("Origine_Dati", "Cliente_ID", "Numero_Ordine")


def _year():
    """Year of a yyyymmdd date key."""
    return (F.col("Data_ID") / 10000).cast("int")


def _month():
    return (F.col("Data_ID") / 100 % 100).cast("int")


def _year_month():
    """Date key as yyyy-MM, null for undated rows."""
    return F.when(F.col("Data_ID").isNotNull(), F.format_string("%04d-%02d", _year(), _month()))


def star_slice(fact: DataFrame, dim_p: DataFrame) -> DataFrame:
    """Quantity, revenue and line count per (product category, year)."""
    sliced = fact.join(dim_p.select("Codice_Articolo", "Categoria"), "Codice_Articolo", "left").withColumn(
        "Anno", _year())
    return sliced.groupBy("Categoria", "Anno").agg(
        F.sum(F.col("Quantita").cast(MONEY)).cast("double").alias("quantity"),
        _revenue().cast("double").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    )


def star_totals(fact: DataFrame, dimensions: dict[str, DataFrame], attributes: list[str]) -> DataFrame:
    """Lines, revenue, orders and average order value by attributes, with all subtotals.

    ``dimensions`` maps a key column, the same in fact and dimension, to the dimension;
    ``attributes`` are any of their columns. There is one row for each subset of the attributes
    and combination of its values. ``livello`` names the subset, and attributes outside it are
    null. Fact rows without a match have null attributes, which is a value like others. An
    order with several values of an attribute counts under each of them.
    """
    rows = fact.select(_order_key().alias("_order"), F.col("Importo_Riga").alias("_amount"),
                       *[F.col(key).alias(f"_key_{key}") for key in dimensions])
    missing = list(attributes)
    for key, dimension in dimensions.items():
        own = [a for a in missing if a in dimension.columns]
        missing = [a for a in missing if a not in own]
        if own:
            side = dimension.select(F.col(key).alias(f"_dim_{key}"), *[F.col(a).alias(f"_{a}") for a in own])
            rows = rows.join(side, F.col(f"_key_{key}") == F.col(f"_dim_{key}"), "left")
    if missing:
        raise ValueError(f"no dimension has the attributes {missing}")
    names = [f"_{a}" for a in attributes]
    # An order's lines are added up first: each subtotal then reads fewer rows. A task holds each of its
    # orders once per subtotal, so it gets few of them.
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 2 ** min(len(names), 4)
    orders = rows.repartition(parts, *names, "_order").groupBy(*names, "_order").agg(F.count(F.lit(1)).alias("_lines"), _revenue("_amount").alias("_revenue"))
    levels = [F.when(F.grouping(name) == 0, F.lit(a)) for name, a in zip(names, attributes)]
    totals = orders.cube(*names).agg(
        F.concat_ws(",", *levels).alias("livello"), F.sum("_lines").alias("lines"), F.coalesce(
            F.sum("_revenue"), F.lit(0)).alias("_total"), F.count_distinct("_order").alias("orders"))
    return totals.select(
        "livello", *[F.col(name).alias(a) for name, a in zip(names, attributes)], "lines",
        F.col("_total").cast("double").alias("revenue"), "orders",
        _ratio(F.col("_total"), F.col("orders")).alias("avg_order_value"))


def kpi_summary(fact: DataFrame) -> DataFrame:
    """Orders, customers, revenue and average order value, in one row."""
    orders = fact.groupBy("Origine_Dati", "Cliente_ID", "Numero_Ordine").agg(_revenue().alias("_rev"))
    agg = orders.agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("Cliente_ID").alias("customers"),
        F.sum("_rev").alias("_rev"),
    )
    return agg.select(
        F.col("orders").cast("bigint"), F.col("customers").cast("bigint"),
        F.col("_rev").cast("double").alias("revenue"),
        _ratio(F.col("_rev"), F.col("orders")).alias("avg_order_value"),
    )


def revenue_by_category(fact: DataFrame, dim_p: DataFrame) -> DataFrame:
    """Revenue, share of total and rank per product category; unmatched codes form the null group."""
    per = (
        fact.join(dim_p.select("Codice_Articolo", "Categoria"), "Codice_Articolo", "left")
        .groupBy("Categoria")
        .agg(F.count(F.lit(1)).alias("lines"),
             F.coalesce(_revenue(), F.lit(0).cast(MONEY)).alias("_rev"))
    )
    everything = Window.partitionBy()
    total = F.sum("_rev").over(everything)
    return per.select(
        "Categoria", "lines",
        F.col("_rev").cast("double").alias("revenue"),
        _ratio(F.col("_rev"), total).alias("share"),
        F.rank().over(Window.orderBy(F.col("_rev").desc())).cast("int").alias("rank"),
    )


def customer_concentration(fact: DataFrame, dim_c: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` customers by revenue with share and cumulative share of total revenue."""
    per = cut_lineage(fact.groupBy("Cliente_ID").agg(_revenue().alias("_rev")), "customer-revenue")
    total = per.agg(F.sum("_rev")).scalar()
    top = per.where(F.col("Cliente_ID").isNotNull()).orderBy(F.col("_rev").desc_nulls_last(), F.col("Cliente_ID").asc()).limit(n)
    ranked = top
    order = Window.orderBy(F.col("_rev").desc_nulls_last(), F.col("Cliente_ID").asc())
    share = _ratio(F.col("_rev"), total)
    with_pos = ranked.select(
        F.row_number().over(order).cast("int").alias("position"), "Cliente_ID", "_rev",
        share.alias("_share"))
    cum = F.sum("_share").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    names = dim_c.select("Cliente_ID", "Cliente")
    return (
        with_pos.select("position", "Cliente_ID", "_rev", "_share", cum.alias("_cum"))
        .join(names, "Cliente_ID", "left")
        .select("position", "Cliente_ID", "Cliente",
                F.col("_rev").cast("double").alias("revenue"),
                F.col("_share").cast("double").alias("share"),
                F.col("_cum").cast("double").alias("cumulative_share"))
    )


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Revenue, orders and lines per calendar year-month; undated rows form the null month."""
    return (
        fact.groupBy(_year_month().alias("AnnoMese"))
        .agg(F.coalesce(_revenue(), F.lit(0).cast(MONEY)).cast("double").alias("revenue"),
             F.count_distinct(_order_key()).cast("bigint").alias("orders"),
             F.count(F.lit(1)).alias("lines"))
    )


def seasonality(fact: DataFrame) -> DataFrame:
    """Revenue per calendar month over all years, years present, average per year and rank."""
    dated = fact.where(F.col("Data_ID").isNotNull()).select(
        _month().alias("NumeroMese"), _year().alias("_year"), "Importo_Riga")
    per = dated.groupBy("NumeroMese").agg(
        _revenue().alias("_rev"), F.count_distinct("_year").alias("years"))
    return per.select(
        "NumeroMese",
        F.col("_rev").cast("double").alias("revenue"),
        F.col("years").cast("bigint"),
        _ratio(F.col("_rev"), F.col("years")).alias("avg_revenue_per_year"),
        F.rank().over(Window.orderBy(F.col("_rev").desc_nulls_last())).cast("int").alias("rank"),
    )


def approx_distinct_customers(history_fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact line count and HyperLogLog++ estimate of distinct customers per year-month."""
    dated = history_fact.where(F.col("Data_ID").isNotNull()).withColumn("AnnoMese", _year_month())
    return dated.groupBy("AnnoMese").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("Cliente_ID", rsd).cast("bigint").alias("customers_approx"))


def drift_percentiles(drift: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of price drift per catalog category."""
    pct = F.percentile_approx("drift_pct", [0.5, 0.9, 0.99], accuracy)
    return (
        drift.where(F.col("drift_pct").isNotNull())
        .groupBy("categoria")
        .agg(F.count(F.lit(1)).alias("n"), pct.alias("_p"))
        .select("categoria", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"),
                F.col("_p")[2].alias("p99"))
    )

