"""Queries compared with their reference SQL run by DuckDB over the same tables."""

import duckdb
import pytest

from orderlake.operators.costs import TOKEN_COST_PER_DAY_SQL, TOKEN_COST_PER_ORDER_SQL, TOKEN_COSTS_SQL
from orderlake.operators.responses import DOCUMENT_RESEND_DEDUP_SQL
from orderlake.operators.warehouse import ACCEPTED_ORDERS_SQL
from orderlake.plans import gold, intake

TABLES = ["agent_calls", "inbound_documents", "raw_extractions", "silver_validation", "silver_correction"]

CASES = [
    ("token_costs", intake.token_costs, TOKEN_COSTS_SQL),
    ("token_cost_per_order", intake.token_cost_per_order, TOKEN_COST_PER_ORDER_SQL),
    ("token_cost_per_day", intake.token_cost_per_day, TOKEN_COST_PER_DAY_SQL),
    ("document_resend_dedup", intake.document_resend_dedup, DOCUMENT_RESEND_DEDUP_SQL),
    ("accepted_orders", gold.accepted_orders, ACCEPTED_ORDERS_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "quantize"):
        return float(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, name, job, sql):
    folder = f"{data_root}/{scale}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    df = job(spark, folder)
    expected = con.execute(sql).fetchall()
    assert _rows(df.collect()) == _rows(expected)
