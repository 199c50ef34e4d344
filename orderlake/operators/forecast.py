"""Monthly demand forecast per product, from the ERP history.

A product's average monthly demand is multiplied by the season of the month: how the
whole history's demand in that month of the year compares with an average month. The
season is taken over all products because single ones sell too rarely to show their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake import config
from orderlake.session import cut_lineage

HORIZON = 12


def demand_forecast(fact: DataFrame, products_unique: DataFrame, last_month: str = "2024-12") -> DataFrame:
    """Expected quantity of each catalog product for each of the 12 months after ``last_month``.

    Rows later than ``last_month`` have no influence. Products without a dated history row
    up to then have no forecast; a month of the year that the history lacks counts as average.
    """
    month = F.floor(F.col("Data_ID") / 100)
    sales = fact.where((F.col("Origine_Dati") == config.HISTORY_ORIGIN) & F.col("Codice_Articolo").isNotNull()
                       & (month <= int(last_month.replace("-", ""))))
    monthly = cut_lineage(sales.groupBy("Codice_Articolo", month.alias("month")).agg(
        F.coalesce(F.sum("Quantita"), F.lit(0.0)).alias("quantity")), "monthly-demand")
    totals = monthly.groupBy("month").agg(F.sum("quantity").alias("total"))
    average = totals.agg(F.avg("total")).scalar()
    seasons = totals.groupBy((F.col("month") % 100).cast("int").alias("month_of_year")).agg(
        F.avg("total").alias("_total")).select("month_of_year", F.when(average > 0, F.col("_total") / average)
                                               .alias("season"))
    n_months = totals.agg(F.count(F.lit(1))).scalar()
    levels = (
        monthly.groupBy("Codice_Articolo").agg(F.sum("quantity").alias("_sum"))
        .join(products_unique.select(F.col("codice").alias("Codice_Articolo")), "Codice_Articolo", "left_semi")
        .select("Codice_Articolo", (F.col("_sum") / n_months).alias("level")))
    start = F.to_date(F.lit(f"{last_month}-01"))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(HORIZON)))
    future = levels.select("*", ahead.alias("_k")).withColumn("_month", F.add_months(start, F.col("_k")))
    return (
        future.withColumn("month_of_year", F.month("_month")).join(seasons, "month_of_year", "left")
        .select("Codice_Articolo", F.date_format("_month", "yyyy-MM").alias("AnnoMese"),
                F.greatest(F.col("level") * F.coalesce(F.col("season"), F.lit(1.0)), F.lit(0.0))
                .alias("quantita_prevista")))
