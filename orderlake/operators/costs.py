"""Model usage costs: per call, per document and per day.

Costs are exact decimals: tokens x dollar rate per million, kept to eight
decimals. Rates are parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake import config
from orderlake.functions.dates import utc_day

COST_TYPE = "decimal(20,8)"


def call_cost(input_tokens: Column, output_tokens: Column,
              input_rate: str = config.INPUT_RATE_PER_MILLION,
              output_rate: str = config.OUTPUT_RATE_PER_MILLION) -> Column:
    """Dollar cost of one call; null when either token count is null."""
    inp = input_tokens.cast("decimal(20,0)") * F.lit(input_rate).cast("decimal(12,6)")
    out = output_tokens.cast("decimal(20,0)") * F.lit(output_rate).cast("decimal(12,6)")
    return ((inp + out) / F.lit(1_000_000).cast("decimal(7,0)")).cast(COST_TYPE)


def token_costs(calls: DataFrame, input_rate: str = config.INPUT_RATE_PER_MILLION,
                output_rate: str = config.OUTPUT_RATE_PER_MILLION) -> DataFrame:
    """One row per distinct call with total tokens and dollar cost."""
    distinct = calls.dropDuplicates(["call_id"])
    return distinct.select(
        "call_id", "document_id", "agente", "tentativo", "input_tokens", "output_tokens",
        (F.col("input_tokens") + F.col("output_tokens")).alias("total_tokens"),
        call_cost(F.col("input_tokens"), F.col("output_tokens"), input_rate, output_rate).alias("cost_usd"),
    )


def token_cost_per_order(costs: DataFrame) -> DataFrame:
    """Documents with a costed call, total and average cost per document, calls and failed calls."""
    per_doc = (
        costs.where(F.col("cost_usd").isNotNull())
        .groupBy("document_id").agg(F.sum("cost_usd").alias("_cost"))
        .agg(F.count(F.lit(1)).alias("documents"), F.sum("_cost").alias("_total"))
    )
    calls = costs.agg(F.count_distinct("call_id")).scalar()
    failed = costs.agg(
        F.count_if(F.col("input_tokens").isNull() | F.col("output_tokens").isNull())).scalar()
    return per_doc.select(
        F.col("documents").cast("bigint"),
        F.col("_total").cast(COST_TYPE).alias("total_cost_usd"),
        F.when(F.col("documents") > 0, F.col("_total").cast("double") / F.col("documents"))
        .alias("avg_cost_per_document"),
        calls.cast("bigint").alias("calls"),
        failed.cast("bigint").alias("failed_calls"),
    )


def daily_costs(costs: DataFrame) -> DataFrame:
    """Calls, tokens and cost per UTC day and agent (batch form of the streaming job)."""
    return (
        costs.withColumn("day", utc_day(F.col("called_at")))
        .groupBy("day", "agente")
        .agg(F.count_distinct("call_id").alias("calls"),
             F.sum("input_tokens").alias("input_tokens"),
             F.sum("output_tokens").alias("output_tokens"),
             F.sum("cost_usd").cast(COST_TYPE).alias("cost_usd"))
    )


# Reference SQL (DuckDB) over the raw ``agent_calls`` table, used to check the
# operators above with the default rates.
TOKEN_COSTS_SQL = """
SELECT call_id, document_id, agente, tentativo, input_tokens, output_tokens,
       input_tokens + output_tokens AS total_tokens,
       CAST((CAST(input_tokens AS DECIMAL(38, 0)) * 0.44 + CAST(output_tokens AS DECIMAL(38, 0)) * 1.76)
            * 0.000001 AS DECIMAL(20, 8)) AS cost_usd
FROM (SELECT DISTINCT ON (call_id) * FROM agent_calls)
"""

TOKEN_COST_PER_ORDER_SQL = f"""
WITH c AS ({TOKEN_COSTS_SQL}),
per_doc AS (SELECT document_id, SUM(cost_usd) AS cost FROM c WHERE cost_usd IS NOT NULL GROUP BY document_id)
SELECT (SELECT COUNT(*) FROM per_doc) AS documents,
       CAST((SELECT SUM(cost) FROM per_doc) AS DECIMAL(20, 8)) AS total_cost_usd,
       CASE WHEN (SELECT COUNT(*) FROM per_doc) > 0
            THEN CAST((SELECT SUM(cost) FROM per_doc) AS DOUBLE) / (SELECT COUNT(*) FROM per_doc) END
            AS avg_cost_per_document,
       (SELECT COUNT(DISTINCT call_id) FROM c) AS calls,
       (SELECT COUNT(*) FROM c WHERE input_tokens IS NULL OR output_tokens IS NULL) AS failed_calls
"""

TOKEN_COST_PER_DAY_SQL = """
WITH c AS (SELECT DISTINCT ON (call_id) * FROM agent_calls)
SELECT CAST(timezone('UTC', called_at) AS DATE) AS day, agente,
       COUNT(DISTINCT call_id) AS calls, SUM(input_tokens) AS input_tokens,
       SUM(output_tokens) AS output_tokens,
       CAST(SUM((CAST(input_tokens AS DECIMAL(38, 0)) * 0.44 + CAST(output_tokens AS DECIMAL(38, 0)) * 1.76)
                * 0.000001) AS DECIMAL(20, 8)) AS cost_usd
FROM c GROUP BY 1, 2
"""
