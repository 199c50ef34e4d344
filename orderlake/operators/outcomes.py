"""What the intake produces from the repair loop: Silver rows, queues and ERP lines.

Orders are re-assembled into JSON once per document from their line rows;
the lines of one order come from one answer, so the per-document collect is
bounded by a single document's size. Tables with texts of each document are joined
by sorting (``hint("merge")``): a broadcast would pass them through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake import config
from orderlake.functions import jsonx
from orderlake.functions.numbers import plain_decimal_text
from orderlake.functions.text import is_blank, strip_ws
from orderlake.operators.repair import RepairOutcome

JSON_OPTIONS = {"ignoreNullFields": "false"}


def order_json(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One JSON object per order, in the extraction answer's shape, with ``fonte``."""
    line_json = F.to_json(F.struct(
        "descrizione_raw", "codice", "descrizione", "quantita", "unita", "prezzo_unitario", "importo"),
        JSON_OPTIONS)
    per_doc = lines.groupBy("document_id").agg(
        F.array_sort(F.collect_list(F.struct("line_number", line_json.alias("_j")))).alias("_lines"))
    righe = F.transform(F.coalesce(F.col("_lines"), F.array().cast(per_doc.schema["_lines"].dataType)),
                        lambda x: F.parse_json(x["_j"]))
    doc = F.struct(
        "tipo", "confidenza", "cliente_raw", "riferimento_cliente", "data_ordine", "partita_iva",
        righe.alias("righe"), "totale", "note", "fonte")
    return orders.join(per_doc.hint("merge"), "document_id", "left").select(
        "document_id", "file_name", F.to_json(doc, JSON_OPTIONS).alias("order_json"))


def silver_tables(outcome: RepairOutcome) -> DataFrame:
    """First-pass validation of every order and the last repair of every order first INVALID."""
    first = outcome.first
    first_json = order_json(first.orders, first.lines)
    validation_rows = first_json.join(
        first.order_reports.select("document_id", "validation_status", "report_json").hint("merge"), "document_id"
    ).select(
        F.lit("silver_validation").alias("table_name"), "document_id", "file_name",
        F.col("validation_status").alias("status"), "order_json",
        F.col("report_json").alias("validation_json"))
    final_json = order_json(outcome.final_orders, outcome.final_lines)
    status = F.when(F.col("final_status").isin("VALID", "WARNING"), F.lit("CORRECTED")).otherwise(F.lit("MANUAL"))
    correction_rows = (
        outcome.summary.where(F.col("first_status") == "INVALID").select("document_id", "final_status")
        .join(final_json.hint("merge"), "document_id")
        .join(outcome.final_reports.select("document_id", "report_json").hint("merge"), "document_id")
        .select(F.lit("silver_correction").alias("table_name"), "document_id", "file_name",
                status.alias("status"), "order_json", F.col("report_json").alias("validation_json"))
    )
    return validation_rows.unionByName(correction_rows)


def review_queue(routed: DataFrame, outcome: RepairOutcome,
                 max_attempts: int = config.MAX_REPAIR_ATTEMPTS) -> DataFrame:
    """Documents for people: human-review routes, orders ending WARNING, orders still INVALID."""
    human = routed.where(F.col("route") == "umano").select(
        "document_id", F.lit("umano").alias("kind"), F.col("route_motivo").alias("reason"))
    final = outcome.summary.join(
        outcome.final_reports.select("document_id", "review_required").hint("merge"), "document_id")
    codes = F.array_sort(F.array_distinct(F.transform(
        F.col("review_required"), lambda x: F.regexp_replace(x, "^L[0-9]+:", ""))))
    warning = final.where(F.col("final_status") == "WARNING").select(
        "document_id", F.lit("warning").alias("kind"), F.array_join(codes, ", ").alias("reason"))
    invalid = (
        final.where(F.col("final_status") == "INVALID")
        .join(outcome.last_correctability.select("document_id", "motivo"), "document_id", "left")
        .select("document_id", F.lit("invalid").alias("kind"),
                F.when(F.col("correggibile").eqNullSafe(False), F.col("motivo"))
                .otherwise(F.lit(f"still INVALID after {max_attempts} attempts")).alias("reason"))
    )
    return human.unionByName(warning).unionByName(invalid)


def intake_outcomes(routed: DataFrame, outcome: RepairOutcome) -> DataFrame:
    """One final outcome per document: route, statuses, correction status, exported, queued."""
    df = routed.select("document_id", "route").join(
        outcome.summary.select("document_id", "first_status", "final_status"), "document_id", "left")
    correction = (F.when((F.col("first_status") == "INVALID") & F.col("final_status").isin("VALID", "WARNING"),
                         F.lit("CORRECTED"))
                  .when((F.col("first_status") == "INVALID") & (F.col("final_status") == "INVALID"),
                        F.lit("MANUAL")))
    return df.select(
        "document_id", "route", "first_status", "final_status",
        correction.alias("correction_status"),
        F.coalesce(F.col("final_status") == "VALID", F.lit(False)).alias("exported"),
        ((F.col("route") == "umano") | F.coalesce(F.col("final_status").isin("WARNING", "INVALID"), F.lit(False)))
        .alias("queued"),
    )


def auto_approval_rate(summary: DataFrame) -> DataFrame:
    """Share of validated orders ending VALID: first pass, after repair, and in total."""
    agg = summary.agg(
        F.count(F.lit(1)).alias("validated"),
        F.count_if(F.col("first_status") == "VALID").alias("valid_first_pass"),
        F.count_if((F.col("first_status") == "INVALID") & (F.col("final_status") == "VALID"))
        .alias("valid_after_repair"),
        F.count_if(F.col("final_status") == "VALID").alias("ending_valid"),
    )

    def rate(c: str):
        return F.when(F.col("validated") > 0, F.col(c) / F.col("validated")).cast("double")

    return agg.select(
        F.col("validated").cast("bigint"), F.col("valid_first_pass").cast("bigint"),
        F.col("valid_after_repair").cast("bigint"), F.col("ending_valid").cast("bigint"),
        rate("valid_first_pass").alias("rate_first_pass"),
        rate("valid_after_repair").alias("rate_after_repair"),
        rate("ending_valid").alias("rate_total"),
    )


def order_number(reference, document_id):
    """Trimmed customer reference, or AUTO-<document_id> when blank."""
    ref = strip_ws(reference)
    return F.when(is_blank(ref), F.concat(F.lit("AUTO-"), document_id)).otherwise(ref)


def erp_rows(outcome: RepairOutcome, customers_unique: DataFrame, products_unique: DataFrame,
             run_ts: str = config.DEFAULT_RUN_TS) -> DataFrame:
    """ERP import lines of every finally VALID order, header fields repeated on each line.

    Customer fields come from the matched master row and product fields from
    the catalog, so the export never carries a value the masters contradict.
    """
    valid = outcome.summary.where(F.col("final_status") == "VALID").select("document_id")
    orders = outcome.final_orders.join(valid, "document_id", "left_semi").join(
        outcome.final_reports.select("document_id", "matched_customer_id", "validation_status").hint("merge"), "document_id")
    cust = customers_unique.select(F.col("id").alias("matched_customer_id"),
                                   F.col("ragione_sociale").alias("_cust_name"),
                                   F.col("partita_iva").alias("_cust_vat"))
    prod = products_unique.select(F.col("codice").alias("_code"), F.col("descrizione").alias("_cat_desc"),
                                  F.col("categoria").alias("_cat"))
    lines = outcome.final_lines.join(valid, "document_id", "left_semi").withColumn(
        "_code_t", strip_ws(F.col("codice")))
    df = (
        lines.join(orders.hint("merge"), "document_id")
        .join(cust, "matched_customer_id", "left")
        .join(prod, F.col("_code_t") == F.col("_code"), "left")
    )
    def num_text(c):
        large = F.when(jsonx.is_large(F.col(c)), jsonx.number_key(F.col(c)))
        return F.coalesce(plain_decimal_text(jsonx.json_number(F.col(c))), F.regexp_replace(large, r"\.0+$", ""))

    return df.select(
        "document_id", "line_number",
        order_number(F.col("riferimento_cliente"), F.col("document_id")).alias("Numero Ordine"),
        F.col("data_ordine").alias("Data Ordine"),
        F.col("matched_customer_id").alias("Cliente ID"),
        F.col("_cust_name").alias("Cliente"),
        F.col("_cust_vat").alias("Partita IVA"),
        F.col("_code_t").alias("Codice Articolo"),
        F.coalesce(F.col("_cat_desc"), F.col("descrizione")).alias("Descrizione"),
        F.col("_cat").alias("Categoria"),
        num_text("quantita").alias("Quantità"),
        F.col("unita").alias("UM"),
        num_text("prezzo_unitario").alias("Prezzo Unitario"),
        num_text("importo").alias("Importo Riga"),
        F.col("validation_status").alias("Stato Validazione"),
        F.lit(run_ts).alias("Data Elaborazione"),
        F.col("fonte").alias("Documento Origine"),
        F.lit(config.ERP_PIPELINE).alias("Pipeline"),
        F.lit(config.ERP_VERSION).alias("Versione"),
    )

