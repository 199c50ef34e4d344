"""Comparing extracted order lines with the lines of the document's own text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import jsonx
from orderlake.functions.text import strip_ws
from orderlake.operators.matching import answer_lines

#: Wide enough for any quantity, so that equal numbers written differently compare equal.
QUANTITY = "decimal(38,12)"


def coded_text_lines(documents: DataFrame, products_unique: DataFrame) -> DataFrame:
    """Table lines of each document's text that start with a catalog code and state a quantity.

    Such a line has four cells between '|': code, description, quantity, unit. ``riga_testo``
    numbers a document's lines from 1; resent copies of a document count once.
    """
    lines = documents.dropDuplicates(["document_id"]).select(
        "document_id", F.posexplode(F.split("body_text", "\n")).alias("_pos", "_line"))
    cells = lines.select("document_id", "_pos", F.split("_line", r"\|", -1).alias("_cells")).where(
        F.size("_cells") == 4)
    stated = cells.select("document_id", "_pos", strip_ws(F.col("_cells")[0]).alias("codice"),
                          strip_ws(F.col("_cells")[2]).alias("_quantity")).where(
        F.col("_quantity").rlike(r"^[0-9]+(\.[0-9]+)?\z"))
    return stated.join(products_unique.select("codice"), "codice", "left_semi").withColumn(
        "riga_testo", F.row_number().over(Window.partitionBy("document_id").orderBy("_pos")))


def extraction_audit(routed: DataFrame, documents: DataFrame, products_unique: DataFrame) -> DataFrame:
    """Whether each coded text line of an order was extracted, and with the quantity it states."""
    orders = routed.where(F.col("route") == "ordine")
    extracted = answer_lines(orders).groupBy("document_id", strip_ws(F.col("codice")).alias("codice")).agg(
        F.collect_set(jsonx.json_number(F.col("quantita"), QUANTITY)).alias("_extracted"))
    text = coded_text_lines(documents.join(orders.select("document_id"), "document_id", "left_semi"),
                            products_unique)
    same = F.array_contains("_extracted", F.col("_quantity").try_cast(QUANTITY))
    return text.join(extracted, ["document_id", "codice"], "left").select(
        "document_id", "riga_testo", "codice", F.col("_quantity").cast("double").alias("quantita_testo"),
        F.when(F.col("_extracted").isNull(), F.lit("LINE_MISSING")).when(same, F.lit("CONFIRMED"))
        .otherwise(F.lit("QUANTITY_DIFFERS")).alias("esito"))
