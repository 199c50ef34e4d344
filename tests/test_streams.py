"""Streaming jobs: restarts and batch boundaries do not change the final result.

The input tables are split into several Parquet files of a landing folder;
rows are taken from the test tables.
"""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlake.operators import costs, outcomes, responses, validation
from orderlake.operators.repair import validate_and_repair
from orderlake.plans import streams
from orderlake.plans.gold import customers_unique, products_unique
from orderlake.sources.tables import read_table
from orderlake.streaming import intake as intake_stream
from orderlake.streaming import token_costs as cost_stream
from tests.helpers import customers, line, order_answer, products, raw_answers


def _land(df, folder, parts, order_col, start, stop):
    """Write row-order slices start..stop of ``df`` as separate files into ``folder``."""
    n = df.count()
    ordered = df.orderBy(order_col).withColumn("_i", F.monotonically_increasing_id())
    ranked = ordered.withColumn("_slice", (F.row_number().over(Window.orderBy("_i")) - 1) * parts / n)
    for k in range(start, stop):
        ranked.where(F.floor("_slice") == k).drop("_i", "_slice").coalesce(1).write.parquet(
            os.path.join(folder, f"slice-{k:03d}"))


def test_token_cost_stream_restart_matches_batch(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    calls = read_table(spark, folder, "agent_calls")
    landing = os.path.join(scratch, "landing")
    _land(calls, landing, 4, "call_id", 0, 2)
    root = os.path.join(scratch, "stream")
    src = os.path.join(landing, "*")
    cost_stream.start(spark, src, f"{root}/results", f"{root}/ckpt", max_files_per_trigger=1).awaitTermination()
    _land(calls, landing, 4, "call_id", 2, 4)
    cost_stream.start(spark, src, f"{root}/results", f"{root}/ckpt", max_files_per_trigger=1).awaitTermination()
    got = sorted(cost_stream.result(spark, f"{root}/results").collect())
    expected = sorted(costs.daily_costs(costs.token_costs(calls).join(
        calls.dropDuplicates(["call_id"]).select("call_id", "called_at"), "call_id")).select(
        "day", "agente", "calls", "input_tokens", "output_tokens", "cost_usd").collect())
    assert got == expected


def test_intake_stream_restart_matches_batch(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    raw = read_table(spark, folder, "raw_extractions").select(*responses.RAW_COLUMNS)
    landing = os.path.join(scratch, "landing")
    _land(raw, landing, 3, "received_at", 0, 2)
    root = os.path.join(scratch, "intake")
    cu, pu = customers_unique(spark, folder), products_unique(spark, folder)
    src = os.path.join(landing, "*")
    intake_stream.start(spark, src, f"{root}/tables", f"{root}/ckpt", cu, pu,
                        max_files_per_trigger=1).awaitTermination()
    _land(raw, landing, 3, "received_at", 2, 3)
    intake_stream.start(spark, src, f"{root}/tables", f"{root}/ckpt", cu, pu,
                        max_files_per_trigger=1).awaitTermination()
    got = sorted(intake_stream.result(spark, f"{root}/tables").collect())
    routed = responses.routed_latest(raw)
    orders, lines = validation.order_state(routed)
    rep = validate_and_repair(orders, lines, cu, pu)
    expected = sorted(outcomes.intake_outcomes(routed, rep).collect())
    assert got == expected


def test_intake_batch_touches_only_its_documents(spark, scratch):
    """Made-up answers: D1 is answered again later, D2 gets an older answer and a redelivery."""
    cu, pu = customers(spark), products(spark)
    root, source = f"{scratch}/tables", f"{scratch}/landing"
    good, no_vat = order_answer(righe=[line()], totale=20), order_answer(righe=[line(code="XXX")], totale=20)
    batches = [[(5, "D1", no_vat), (6, "D2", good), (7, "D3", good)], [(8, "D1", good), (2, "D2", no_vat)],
               [(6, "D2", good)], [(9, "D4", no_vat)]]
    for rows in batches:
        raw_answers(spark, rows).coalesce(1).write.mode("append").parquet(source)
        intake_stream.start(spark, source, root, f"{scratch}/ckpt", cu.drop("_stored_order"),
                            pu.drop("_stored_order")).awaitTermination()
    written = spark.read.parquet(f"{root}/outcomes").select("v", "document_id", "final_status").collect()
    status = {(r["v"], r["document_id"]): r["final_status"] for r in written}
    assert status == {(0, "D1"): "INVALID", (0, "D2"): "VALID", (0, "D3"): "VALID", (1, "D1"): "VALID",
                      (3, "D4"): "INVALID"}
    assert {r["document_id"]: r["final_status"] for r in intake_stream.result(spark, root).collect()} == {
        "D1": "VALID", "D2": "VALID", "D3": "VALID", "D4": "INVALID"}
    review = spark.read.parquet(f"{root}/review_queue").select("batch", "document_id").collect()
    assert sorted(map(tuple, review)) == [(0, "D1"), (3, "D4")]


def test_stream_reads_tables_stored_as_folders(spark, data_root, scratch):
    calls = read_table(spark, f"{data_root}/sf0.001", "agent_calls")
    calls.repartition(3).write.parquet(f"{scratch}/agent_calls.parquet")
    whole = sorted(streams.daily_token_cost_stream(spark, f"{data_root}/sf0.001").collect())
    assert whole and sorted(streams.daily_token_cost_stream(spark, scratch).collect()) == whole
