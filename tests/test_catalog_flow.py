"""Gold from CSV exports, and the flow from answers to catalog tables."""

from orderlake.plans import exports, gold
from orderlake.sources.tables import read_silver, read_table

CSV = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
       "ignoreTrailingWhiteSpace": "false"}
MASTERS = ["customer_master", "product_catalog", "order_headers", "order_lines"]


def same(a, b):
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_gold_is_the_same_from_csv_exports(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    for name in MASTERS:
        table = read_table(spark, folder, name).coalesce(1)  # one file keeps the stored order
        table.write.options(**CSV).csv(f"{scratch}/{name}.csv")
    for name in ("silver_validation", "silver_correction"):
        read_table(spark, folder, name).write.parquet(f"{scratch}/{name}.parquet")
    same(gold.unique_customers(spark, scratch), gold.unique_customers(spark, folder))
    same(exports.gold_star_build(spark, scratch, out=f"{scratch}/a"),
         exports.gold_star_build(spark, folder, out=f"{scratch}/b"))


def test_answers_become_catalog_tables(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    spark.sql(f"create database flow location '{scratch}/flow'")
    try:
        fact = exports.documents_to_gold(spark, folder, out=scratch, database="flow")
        first = spark.createDataFrame(fact.collect(), fact.schema)
        outcomes = {r["document_id"]: r["final_status"]
                    for r in exports.order_intake_batch(spark, folder, out=f"{scratch}/intake").collect()}
        lines = {r["document_id"]: r["lines_final"]
                 for r in exports.IntakeRun(spark, folder).repairs.summary.collect()}
        per_order = {}
        for r in first.where("Origine_Dati <> 'Storico'").collect():
            doc = r["Riga_ID"].rsplit("-", 1)[0]
            per_order[doc] = per_order.get(doc, 0) + 1
        accepted = {d: lines[d] for d, s in outcomes.items() if s in ("VALID", "WARNING") and lines[d]}
        assert {d: n for d, n in per_order.items() if d in outcomes} == accepted
        # Running again on the resulting Silver tables changes nothing.
        silver = read_silver(spark, "flow.silver_validation", "flow.silver_correction")
        counts = [s.count() for s in silver]
        same(exports.documents_to_gold(spark, folder, out=scratch, database="flow", earlier=silver), first)
        assert counts == [spark.table(f"flow.{t}").count() for t in exports.SILVER_TABLES]
        assert {"dim_clienti", "dim_articoli", "dim_data", "fact_rejects"} <= {
            t.name for t in spark.catalog.listTables("flow")}
    finally:
        spark.sql("drop database flow cascade")
