"""Gold jobs: masters, enriched ERP history, the fact table, dimensions and measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import config
from orderlake.operators import analytics, forecast, warehouse
from orderlake.session import cut_lineage
from orderlake.sources import masters
from orderlake.sources.tables import read_table, read_table_in_order


# ---------------------------------------------------------------- inputs

def customers_unique(spark: SparkSession, folder: str) -> DataFrame:
    return masters.unique_customers(read_table_in_order(spark, folder, "customer_master"))


def products_unique(spark: SparkSession, folder: str) -> DataFrame:
    return masters.unique_products(read_table_in_order(spark, folder, "product_catalog"))


def enriched_history(spark: SparkSession, folder: str) -> DataFrame:
    headers = warehouse.unique_headers(read_table_in_order(spark, folder, "order_headers"))
    return warehouse.enrich_history(
        read_table(spark, folder, "order_lines"), headers,
        customers_unique(spark, folder), products_unique(spark, folder))


def accepted(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.accepted_orders(read_table(spark, folder, "silver_validation"),
                                     read_table(spark, folder, "silver_correction"))


def document_fact(spark: SparkSession, folder: str, run_ts: str = config.DEFAULT_RUN_TS) -> DataFrame:
    return warehouse.fact_from_documents(accepted(spark, folder), customers_unique(spark, folder),
                                         products_unique(spark, folder), run_ts)


def history_fact(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.fact_from_history(enriched_history(spark, folder))


def fact(spark: SparkSession, folder: str, run_ts: str = config.DEFAULT_RUN_TS) -> DataFrame:
    return warehouse.fact_of_lines(
        document_fact(spark, folder, run_ts), read_table(spark, folder, "order_lines"),
        warehouse.unique_headers(read_table_in_order(spark, folder, "order_headers")),
        customers_unique(spark, folder), products_unique(spark, folder))


# ---------------------------------------------------------------- registered jobs

def unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer master unique by id, last stored row winning, with the copy count."""
    return customers_unique(spark, folder)


def unique_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product catalog unique by code, last stored row winning, with the copy count."""
    return products_unique(spark, folder)


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.dim_customers(customers_unique(spark, folder))


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.dim_products(products_unique(spark, folder))


def enrich_history(spark: SparkSession, folder: str) -> DataFrame:
    return enriched_history(spark, folder).drop("_product_found")


def price_drift(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.price_drift(enriched_history(spark, folder))


def completeness_flag(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.completeness_flag(enriched_history(spark, folder))


def fact_from_history(spark: SparkSession, folder: str) -> DataFrame:
    return history_fact(spark, folder)


def accepted_orders(spark: SparkSession, folder: str) -> DataFrame:
    return accepted(spark, folder)


def fact_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.fact_rejects(accepted(spark, folder))


def fact_from_documents(spark: SparkSession, folder: str) -> DataFrame:
    return document_fact(spark, folder)


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    return fact(spark, folder)


def dim_dates(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.dim_dates(fact(spark, folder))


def quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    f = cut_lineage(fact(spark, folder), "fact")
    return warehouse.quality_counts(f, dim_customers(spark, folder), dim_products(spark, folder),
                                    warehouse.dim_dates(f))


def star_slice(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.star_slice(fact(spark, folder), dim_products(spark, folder))


def star_totals(spark: SparkSession, folder: str,
                attributes: tuple[str, ...] = ("Categoria", "Provincia", "Anno")) -> DataFrame:
    """Revenue and orders by attributes of customers, products and dates, with every subtotal."""
    f = cut_lineage(fact(spark, folder), "fact")
    return analytics.star_totals(f, {
        "Cliente_ID": dim_customers(spark, folder), "Codice_Articolo": dim_products(spark, folder),
        "Data_ID": warehouse.dim_dates(f)}, list(attributes))


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.kpi_summary(fact(spark, folder))


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.revenue_by_category(fact(spark, folder), dim_products(spark, folder))


def customer_concentration(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return analytics.customer_concentration(fact(spark, folder), dim_customers(spark, folder), n)


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_revenue(fact(spark, folder))


def seasonality(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.seasonality(fact(spark, folder))


def demand_forecast(spark: SparkSession, folder: str, last_month: str = "2024-12") -> DataFrame:
    """Expected monthly quantity of each product in the year after ``last_month``."""
    return forecast.demand_forecast(fact(spark, folder), products_unique(spark, folder), last_month)


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_customers(history_fact(spark, folder))


def drift_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    e = enriched_history(spark, folder)
    drift = e.select("categoria", warehouse.drift_expr(F.col("prezzo_unitario"),
                                                       F.col("prezzo_listino")).alias("drift_pct"))
    return analytics.drift_percentiles(drift)
