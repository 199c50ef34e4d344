"""Joins of documents' texts; the rows are made up for the tests."""

from pyspark.sql import functions as F

from orderlake.operators import outcomes


def test_orders_are_not_broadcast(spark):
    fields = ["file_name", "tipo", "confidenza", "cliente_raw", "riferimento_cliente", "data_ordine", "partita_iva",
              "totale", "note", "fonte"]
    orders = spark.range(5).select(F.concat(F.lit("D"), "id").alias("document_id"), *[F.lit(f).alias(f) for f in fields])
    lines = spark.range(10).select(F.concat(F.lit("D"), F.col("id") % 4).alias("document_id"), F.col("id").alias("line_number"), *[
        F.lit(1).alias(f) for f in ("descrizione_raw", "codice", "descrizione", "quantita", "unita", "prezzo_unitario", "importo")])
    made = outcomes.order_json(orders, lines)
    assert sorted(r["order_json"].count('"codice":1') for r in made.collect()) == [0, 2, 2, 3, 3]
    assert "Broadcast" not in made._jdf.queryExecution().executedPlan().toString()
