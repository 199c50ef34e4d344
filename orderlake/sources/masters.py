"""Customer master and product catalog: CSV readers and key de-duplication.

Masters are made unique by key before any join, so that a repeated key in an
export never multiplies order lines. The later stored row wins. The pick is a
``max_by`` aggregate, which Spark pre-aggregates on the map side, so a key
repeated many times costs no more than a key seen once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.sources.tables import STORED_ORDER, read_csv


def read_customers(spark: SparkSession, path: str) -> DataFrame:
    """Customer master CSV: nine string columns, leading zeros kept."""
    return read_csv(spark, path, schemas.CUSTOMER_SCHEMA)


def read_products(spark: SparkSession, path: str) -> DataFrame:
    """Product catalog CSV: four strings and the list price as decimal(14,4)."""
    return read_csv(spark, path, schemas.PRODUCT_SCHEMA)


def _last_stored(df: DataFrame, key: str, columns: list[str], order: Column) -> DataFrame:
    latest = F.max_by(F.struct(*[F.col(c) for c in columns]), order)
    return (
        df.groupBy(key)
        .agg(latest.alias("_row"), F.count(F.lit(1)).alias("n_rows"))
        .select(*[F.col(f"_row.{c}").alias(c) for c in columns], "n_rows")
    )


def unique_customers(customers: DataFrame) -> DataFrame:
    """One row per customer id; the row stored last wins; ``n_rows`` counts copies.

    ``customers`` must carry the stored-order column (see ``sources.tables``).
    """
    return _last_stored(customers, "id", schemas.CUSTOMER_COLUMNS, F.col(STORED_ORDER))


def unique_products(products: DataFrame) -> DataFrame:
    """One row per product code; the row stored last wins; ``n_rows`` counts copies."""
    return _last_stored(products, "codice", schemas.PRODUCT_COLUMNS, F.col(STORED_ORDER))
