"""Pricing of quote and order lines, and operator messages for requests.

Prices always come from the catalog, never from the document. Messages are
rows of an outbox table (recipient list, subject, HTML body); sending them is
left to the mail system, whose receipts are joined back to report delivery.
Every value inserted into HTML is escaped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake import config
from orderlake.functions import jsonx
from orderlake.functions.numbers import euro, plain_decimal_text
from orderlake.functions.text import html_escape

QTY = "decimal(12,3)"
AMOUNT = "decimal(18,2)"


def price_lines(matched: DataFrame, lines: DataFrame, routed: DataFrame,
                products_unique: DataFrame) -> DataFrame:
    """Catalog description, unit and price per quote/order line, amount and document total."""
    docs = routed.where(F.col("route").isin("quotazione", "ordine")).select("document_id")
    prod = products_unique.select(F.col("codice").alias("_pc"), F.col("descrizione").alias("_pd"),
                                  F.col("unita_misura").alias("_pu"), F.col("prezzo_listino").alias("_pp"))
    df = (
        matched.join(docs, "document_id", "left_semi")
        .join(lines.select("document_id", "line_number", "quantita"), ["document_id", "line_number"])
        .join(prod, F.col("matched_code") == F.col("_pc"), "left")
        .withColumn("_q", jsonx.json_number(F.col("quantita"), QTY))
    )
    amount = F.round(F.col("_q") * F.col("_pp"), 2).try_cast(AMOUNT)
    total = F.coalesce(F.sum("importo").over(Window.partitionBy("document_id")), F.lit(0)).try_cast(AMOUNT)
    return df.select(
        "document_id", "line_number", F.col("matched_code").alias("codice"),
        F.col("_pd").alias("descrizione"), F.col("_pu").alias("unita"),
        F.col("_pp").alias("prezzo_unitario"), F.col("_q").alias("quantita"),
        amount.alias("importo"),
    ).withColumn("totale", total)


def _cliente(c: Column) -> Column:
    return F.coalesce(c, F.lit(config.MISSING_DISPLAY))


def info_outbox(routed: DataFrame, address: str = config.OPERATOR_ADDRESS,
                prefix: str = config.SUBJECT_PREFIX) -> DataFrame:
    """Draft answer message for each information request."""
    info = routed.where(F.col("route") == "info")
    cliente = _cliente(F.col("cliente_raw"))
    body = F.concat(
        F.lit("<h2>Richiesta di informazioni</h2><p><b>Documento:</b> "), html_escape(F.col("fonte")),
        F.lit("</p><p><b>Cliente:</b> "), html_escape(cliente),
        F.lit("</p><p><b>Bozza di risposta:</b></p><p>"),
        html_escape(F.coalesce(F.col("risposta"), F.lit(""))), F.lit("</p>"))
    return info.select(
        "document_id", F.array(F.lit(address)).alias("to"),
        F.concat(F.lit(prefix + " Bozza risposta info — "), F.col("fonte")).alias("subject"),
        cliente.alias("cliente"), body.alias("bodyHtml"))


def _cell(c: Column) -> Column:
    return F.concat(F.lit("<td>"), c, F.lit("</td>"))


def quote_outbox(routed: DataFrame, priced: DataFrame, address: str = config.OPERATOR_ADDRESS,
                 prefix: str = config.SUBJECT_PREFIX) -> DataFrame:
    """Quote message with an HTML table of priced lines and the total in euros."""
    quotes = routed.where(F.col("route") == "quotazione").select("document_id", "cliente_raw", "fonte")
    missing = F.lit(config.MISSING_DISPLAY)
    row_html = F.concat(
        F.lit("<tr>"),
        _cell(html_escape(F.coalesce(F.col("codice"), missing))),
        _cell(html_escape(F.coalesce(F.col("descrizione"), missing))),
        _cell(F.coalesce(plain_decimal_text(F.col("quantita")), missing)),
        _cell(html_escape(euro(F.col("prezzo_unitario")))),
        _cell(html_escape(euro(F.col("importo")))),
        F.lit("</tr>"))
    per_doc = priced.groupBy("document_id").agg(
        F.array_sort(F.collect_list(F.struct("line_number", row_html.alias("_row")))).alias("_rows"),
        F.first("totale").alias("_total"))
    df = quotes.join(per_doc, "document_id", "left")
    rows = F.coalesce(F.col("_rows"), F.array().cast(per_doc.schema["_rows"].dataType))
    total = F.when(F.size(rows) > 0, F.col("_total")).otherwise(F.lit(0).cast(AMOUNT))
    total_text = euro(total)
    cliente = _cliente(F.col("cliente_raw"))
    body = F.concat(
        F.lit("<h2>Richiesta di quotazione</h2><p><b>Cliente:</b> "), html_escape(cliente),
        F.lit("</p><p><b>Documento:</b> "), html_escape(F.col("fonte")),
        F.lit("</p><table><tr><th>Codice</th><th>Descrizione</th><th>Quantità</th>"
              "<th>Prezzo unitario</th><th>Importo</th></tr>"),
        F.array_join(F.transform(rows, lambda r: r["_row"]), ""),
        F.lit("</table><p><b>Totale:</b> "), html_escape(total_text), F.lit("</p>"))
    return df.select(
        "document_id", F.array(F.lit(address)).alias("to"),
        F.concat(F.lit(prefix + " Quotazione — "), cliente).alias("subject"),
        F.size(rows).cast("int").alias("n_rows"),
        total_text.alias("totale_text"),
        body.alias("bodyHtml"))


def delivery_outcomes(routed: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per info or quote request: type, customer, source, quote total and delivery outcome."""
    req = routed.where(F.col("route").isin("info", "quotazione"))
    outcome = receipts.dropDuplicates(["receipt_id"]).groupBy("document_id").agg(
        F.max(F.col("esito") == "ok").alias("_ok"),
        F.max(F.col("esito") == "errore_invio").alias("_err"))
    total = F.when(F.col("route") == "quotazione",
                   jsonx.json_number(jsonx.field(F.col("_obj"), "totale"), "decimal(38,10)").try_cast(AMOUNT))
    return req.join(outcome, "document_id", "left").select(
        "document_id", F.col("route").alias("tipo"), _cliente(F.col("cliente_raw")).alias("cliente"),
        F.col("fonte"), total.alias("totale"),
        F.when(F.col("_ok"), F.lit("ok")).when(F.col("_err"), F.lit("errore_invio"))
        .otherwise(F.lit("pending")).alias("esito"))


def messages(info: DataFrame, quotes: DataFrame) -> DataFrame:
    """Outbox table: recipient list, subject and HTML body of every drafted message."""
    cols = ["document_id", "to", "subject", "bodyHtml"]
    return info.select(F.lit("info").alias("tipo"), *cols).unionByName(
        quotes.select(F.lit("quotazione").alias("tipo"), *cols))
