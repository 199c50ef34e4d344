"""Gold star schema: dimensions, enriched history, fact rows and quality counts.

History lines are joined to their header and both masters once, with masters
made unique by key first so joins never multiply lines. Accepted Silver orders
are flattened with ``posexplode`` on the parsed JSON, without leaving the JVM.
Ties between copies of a key are broken by ``max`` over a struct of the
priority and the remaining columns, an aggregate that Spark pre-aggregates on
the map side; a hot key therefore never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake import config, schemas
from orderlake.functions import jsonx
from orderlake.functions.dates import date_key, iso_date, key_to_date
from orderlake.session import cut_lineage
from orderlake.sources.tables import STORED_ORDER


# ---------------------------------------------------------------- dimensions

def dim_customers(customers_unique: DataFrame) -> DataFrame:
    """Customer dimension: one row per id, the nine master fields renamed."""
    c = F.col
    return customers_unique.select(
        c("id").alias("Cliente_ID"), c("ragione_sociale").alias("Cliente"),
        c("partita_iva").alias("Partita_IVA"), c("indirizzo").alias("Indirizzo"),
        c("cap").cast("string").alias("CAP"), c("citta").alias("Citta"),
        c("provincia").alias("Provincia"), c("email").alias("Email"),
        c("telefono").cast("string").alias("Telefono"),
    )


def dim_products(products_unique: DataFrame) -> DataFrame:
    """Product dimension: one row per code, list price as double."""
    c = F.col
    return products_unique.select(
        c("codice").alias("Codice_Articolo"), c("descrizione").alias("Descrizione"),
        c("categoria").alias("Categoria"), c("unita_misura").alias("Unita_Misura"),
        c("prezzo_listino").cast("double").alias("Prezzo_Listino"),
    )


def dim_dates(fact: DataFrame) -> DataFrame:
    """Date dimension over the distinct non-null Data_ID of the fact (observed dates only).

    Month and weekday names are English, as ``date_format`` renders them.
    """
    keys = fact.select("Data_ID").where(F.col("Data_ID").isNotNull()).distinct()
    d = key_to_date(F.col("Data_ID"))
    return keys.select(
        d.alias("Data"),
        F.col("Data_ID").cast("int").alias("Data_ID"),
        F.year(d).alias("Anno"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("Trimestre"),
        F.month(d).alias("NumeroMese"),
        F.date_format(d, "MMMM").alias("Mese"),
        F.date_format(d, "yyyy-MM").alias("AnnoMese"),
        F.dayofmonth(d).alias("Giorno"),
        F.date_format(d, "EEEE").alias("NomeGiorno"),
    )


# ---------------------------------------------------------------- history

def unique_headers(headers: DataFrame) -> DataFrame:
    """One header per id_ordine; the row stored last wins."""
    cols = schemas.HEADER_COLUMNS
    return (
        headers.groupBy("id_ordine")
        .agg(F.max_by(F.struct(*cols), F.col(STORED_ORDER)).alias("_h"))
        .select(*[F.col(f"_h.{c}").alias(c) for c in cols])
    )


def enrich_history(lines: DataFrame, headers_unique: DataFrame,
                   customers_unique: DataFrame, products_unique: DataFrame) -> DataFrame:
    """Every history line with its header, customer flag and product data; orphans kept.

    Joins compare strings exactly. All three right sides are unique by key, so
    the row count equals the lines' row count. Customers are looked up per header,
    of which there are fewer than lines.
    """
    cust = customers_unique.select(F.col("id").alias("_cust_id"))
    h = headers_unique.select("id_ordine", "riferimento_cliente", "id_cliente", "data_ordine").join(
        cust, F.col("id_cliente") == F.col("_cust_id"), "left")
    prod = products_unique.select(F.col("codice").alias("_code"), "categoria", "prezzo_listino")
    out = (
        lines.select("id_riga", "id_ordine", "codice_articolo", "descrizione_articolo",
                     "quantita", "prezzo_unitario", "importo_riga")
        .join(h, "id_ordine", "left")
        .join(prod, F.col("codice_articolo") == F.col("_code"), "left")
    )
    return out.select(
        "id_riga", "id_ordine", "riferimento_cliente", "id_cliente", "data_ordine",
        "codice_articolo", "descrizione_articolo", "quantita", "prezzo_unitario",
        "importo_riga",
        F.col("_cust_id").isNotNull().alias("customer_found"),
        "categoria", "prezzo_listino",
        F.col("_code").isNotNull().alias("_product_found"),
    )


def drift_expr(price, list_price):
    """Signed deviation from list in percent, exact decimal, half away from zero to 1 decimal."""
    pct = F.try_divide((price - list_price) * F.lit(100), list_price)
    return F.when(list_price != 0, F.round(pct, 1)).cast("double")


def price_drift(enriched: DataFrame) -> DataFrame:
    """Per history line: (price - list) / list x 100, null when unmatched or list is zero."""
    return enriched.select(
        "id_riga", "id_ordine", "codice_articolo", "prezzo_unitario", "prezzo_listino",
        drift_expr(F.col("prezzo_unitario"), F.col("prezzo_listino")).alias("drift_pct"),
    )


def completeness_flag(enriched: DataFrame) -> DataFrame:
    """Incomplete when the customer is not a master id or the product has no category."""
    category_found = F.col("_product_found") & F.col("categoria").isNotNull()
    return enriched.select(
        "id_riga", "id_ordine", "customer_found",
        category_found.alias("category_found"),
        (~(F.col("customer_found") & category_found)).alias("dati_incompleti"),
    )


def fact_from_history(enriched: DataFrame) -> DataFrame:
    """Map enriched history lines to the eighteen fact columns with lineage tags."""
    date_id = date_key(iso_date(F.substring(F.col("data_ordine"), 1, 10)))
    category_found = F.col("_product_found") & F.col("categoria").isNotNull()
    return enriched.select(
        F.col("id_riga").alias("Riga_ID"),
        F.col("riferimento_cliente").alias("Numero_Ordine"),
        F.col("data_ordine").alias("Data_Ordine"),
        date_id.alias("Data_ID"),
        F.col("id_cliente").alias("Cliente_ID"),
        F.col("codice_articolo").alias("Codice_Articolo"),
        F.col("descrizione_articolo").alias("Descrizione_Riga"),
        F.col("quantita").cast("double").alias("Quantita"),
        F.col("prezzo_unitario").cast("double").alias("Prezzo_Unitario"),
        F.col("importo_riga").cast("double").alias("Importo_Riga"),
        F.lit(config.HISTORY_STATUS).alias("Stato_Validazione"),
        F.lit(config.HISTORY_ORIGIN).alias("Origine_Dati"),
        (~(F.col("customer_found") & category_found)).alias("Dati_Incompleti"),
        drift_expr(F.col("prezzo_unitario"), F.col("prezzo_listino")).alias("Scostamento_Prezzo_Pct"),
        F.lit(None).cast("string").alias("Data_Elaborazione"),
        F.lit(config.HISTORY_SOURCE_DOCUMENT).alias("Documento_Origine"),
        F.lit(config.HISTORY_PIPELINE).alias("Pipeline"),
        F.lit(config.HISTORY_VERSION).alias("Versione"),
    )


# ---------------------------------------------------------------- documents

def accepted_orders(silver_validation: DataFrame, silver_correction: DataFrame) -> DataFrame:
    """Orders that reach Gold, one per document: a CORRECTED repair wins over a first pass.

    Among rows of the same source the greatest (order_json, validation_json)
    in code-point order wins, which makes the pick independent of row order.
    """
    validated = silver_validation.where(F.col("validation_status").isin("VALID", "WARNING")).select(
        "document_id", "file_name", F.lit(1).alias("_prio"), F.lit("validation").alias("source"),
        "order_json", "validation_json")
    corrected = silver_correction.where(F.col("correction_status") == "CORRECTED").select(
        "document_id", "file_name", F.lit(2).alias("_prio"), F.lit("correction").alias("source"),
        F.col("corrected_order_json").alias("order_json"), "validation_json")
    best = F.max(F.struct("_prio", "order_json", "validation_json", "file_name", "source"))
    return (
        validated.unionByName(corrected)
        .groupBy("document_id").agg(best.alias("_w"))
        .select("document_id", "_w.file_name", "_w.source", "_w.order_json", "_w.validation_json")
    )


def _parse_accepted(accepted: DataFrame) -> DataFrame:
    parsed = jsonx.computed_once(accepted, _order=jsonx.strict_object(F.col("order_json")),
                                 _report=jsonx.strict_object(F.col("validation_json")))
    return jsonx.computed_once(
        parsed, _righe=F.try_variant_get(F.col("_order"), "$.righe", "array<variant>"))


def fact_rejects(accepted: DataFrame) -> DataFrame:
    """Accepted orders whose JSON is not one object ('bad_json') or has no line array ('no_lines')."""
    parsed = _parse_accepted(accepted)
    reason = (F.when(F.col("_order").isNull(), F.lit("bad_json"))
              .when(F.col("_righe").isNull(), F.lit("no_lines")))
    source = F.when(F.col("source") == "correction", F.lit("silver_correction")).otherwise(
        F.lit("silver_validation"))
    return parsed.select("document_id", "file_name", source.alias("source"),
                         reason.alias("reason")).where(F.col("reason").isNotNull())


def fact_from_documents(accepted: DataFrame, customers_unique: DataFrame,
                        products_unique: DataFrame, run_ts: str = config.DEFAULT_RUN_TS) -> DataFrame:
    """One fact row per line of each readable accepted order, with defaults and lineage tags."""
    parsed = _parse_accepted(accepted).where(F.col("_righe").isNotNull())
    report = F.col("_report")
    o = F.col("_order")
    orders = parsed.select(
        "document_id", "file_name", "_righe",
        jsonx.text_field(o, "riferimento_cliente").alias("_ref"),
        jsonx.text_field(o, "data_ordine").alias("_date"),
        jsonx.text_field(o, "fonte").alias("_fonte"),
        F.variant_get(report, "$.customer_validation.matched_customer_id", "string").alias("_cust"),
        F.variant_get(report, "$.validation_status", "string").alias("_status"),
    )
    lines = orders.select("*", F.posexplode("_righe").alias("_pos", "_line")).drop("_righe")
    ln = F.col("_line")
    desc_raw = jsonx.text_field(ln, "descrizione_raw")
    desc = jsonx.text_field(ln, "descrizione")
    cust_id = F.when(F.col("_cust") != "", F.col("_cust"))
    rows = lines.select(
        F.concat_ws("-", F.col("document_id"), F.col("_pos").cast("string")).alias("Riga_ID"),
        F.when(F.col("_ref").isNull() | (F.col("_ref") == ""),
               F.concat(F.lit("AUTO-"), F.col("document_id"))).otherwise(F.col("_ref")).alias("Numero_Ordine"),
        F.col("_date").alias("Data_Ordine"),
        date_key(iso_date(F.col("_date"))).alias("Data_ID"),
        cust_id.alias("Cliente_ID"),
        jsonx.text_field(ln, "codice").alias("Codice_Articolo"),
        F.when(desc_raw.isNull() | (desc_raw == ""), desc).otherwise(desc_raw).alias("Descrizione_Riga"),
        jsonx.json_number(jsonx.field(ln, "quantita"), "double").alias("Quantita"),
        jsonx.json_number(jsonx.field(ln, "prezzo_unitario"), "double").alias("Prezzo_Unitario"),
        jsonx.json_number(jsonx.field(ln, "importo"), "double").alias("Importo_Riga"),
        F.coalesce(F.col("_status"), F.lit("VALID")).alias("Stato_Validazione"),
        F.lit(config.DOCUMENT_ORIGIN).alias("Origine_Dati"),
        F.lit(run_ts).alias("Data_Elaborazione"),
        F.coalesce(F.col("_fonte"), F.col("file_name")).alias("Documento_Origine"),
    )
    cust = customers_unique.select(F.col("id").alias("_cust_id"))
    prod = products_unique.where(F.col("categoria").isNotNull()).select(F.col("codice").alias("_code"))
    flagged = (
        rows.join(cust, F.col("Cliente_ID") == F.col("_cust_id"), "left")
        .join(prod, F.col("Codice_Articolo") == F.col("_code"), "left")
        .withColumn("Dati_Incompleti", F.col("_cust_id").isNull() | F.col("_code").isNull())
        .withColumn("Scostamento_Prezzo_Pct", F.lit(None).cast("double"))
        .withColumn("Pipeline", F.lit(config.DOCUMENT_PIPELINE))
        .withColumn("Versione", F.lit(config.DOCUMENT_VERSION))
    )
    return flagged.select(*schemas.FACT_NAMES)


def fact_orders(doc_fact: DataFrame, history_fact: DataFrame) -> DataFrame:
    """One fact row per non-null Riga_ID, document rows winning over history rows.

    Among rows of the same source, the row whose columns (in order, nulls
    first) are greatest wins. Rows with a null Riga_ID are kept once each.
    Both rules are one aggregation: the group key is the Riga_ID, plus the
    whole row when the Riga_ID is null, so the inputs are read once. Nearly all
    keys are unique: rows are dealt out by key first, and sorted only once, in
    partitions of the shuffle's size instead of the input files'.
    """
    others = [n for n in schemas.FACT_NAMES if n != "Riga_ID"]
    both = (doc_fact.select(F.lit(1).alias("_prio"), *schemas.FACT_NAMES)
            .unionByName(history_fact.select(F.lit(0).alias("_prio"), *schemas.FACT_NAMES)))
    unkeyed = F.when(F.col("Riga_ID").isNull(), F.struct(*others))
    return (
        both.withColumn("_row", unkeyed).withColumn("_part", F.when(F.col("Riga_ID").isNull(), F.xxhash64("_row")))
        .repartition("Riga_ID", "_part").groupBy("Riga_ID", "_part", "_row")
        .agg(F.max(F.struct("_prio", *others)).alias("_w"))
        .select("Riga_ID", *[F.col(f"_w.{c}").alias(c) for c in others])
        .select(*schemas.FACT_NAMES)
    )


def fact_of_lines(doc_fact: DataFrame, lines: DataFrame, headers_unique: DataFrame,
                  customers_unique: DataFrame, products_unique: DataFrame) -> DataFrame:
    """``fact_orders`` of the document rows and the history lines.

    Only rows that may share their id with another row are dealt out by id and compared. A
    first pass over the ids alone, as 64-bit hashes, finds them; missing ids share one hash.
    All other history lines become fact rows where they are.
    """
    docs = cut_lineage(doc_fact, "document-fact")
    keyed = lines.withColumn("_key", F.xxhash64("id_riga"))
    keys = keyed.select("_key").unionByName(docs.select(F.xxhash64("Riga_ID").alias("_key")))
    shared = cut_lineage(keys.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                         .select("_key"), "shared-ids")

    def history(kind: str) -> DataFrame:
        return fact_from_history(enrich_history(
            keyed.join(shared, "_key", kind), headers_unique, customers_unique, products_unique))

    return fact_orders(docs, history("left_semi")).unionByName(history("left_anti"))


# ---------------------------------------------------------------- counts

def quality_counts(fact: DataFrame, dim_c: DataFrame, dim_p: DataFrame, dim_d: DataFrame) -> DataFrame:
    """History line, incomplete and drift counts plus each Gold table's row count, in one row."""
    hist = F.col("Origine_Dati") == config.HISTORY_ORIGIN
    drift = F.col("Scostamento_Prezzo_Pct")
    fact_counts = fact.agg(
        F.count_if(hist).alias("history_lines"),
        F.count_if(hist & F.col("Dati_Incompleti")).alias("incomplete_lines"),
        F.count_if(hist & (drift > 5.0)).alias("drift_above_5"),
        F.count_if(hist & (F.abs(drift) > 5.0)).alias("drift_beyond_5"),
        F.count(F.lit(1)).alias("fact_rows"),
    )
    out = fact_counts.select(
        "*",
        dim_c.agg(F.count(F.lit(1))).scalar().alias("dim_customer_rows"),
        dim_p.agg(F.count(F.lit(1))).scalar().alias("dim_product_rows"),
        dim_d.agg(F.count(F.lit(1))).scalar().alias("dim_date_rows"),
    )
    return out.select(
        *[F.col(c).cast("bigint") for c in (
            "history_lines", "incomplete_lines", "drift_above_5", "drift_beyond_5",
            "fact_rows", "dim_customer_rows", "dim_product_rows", "dim_date_rows")])


# Reference SQL (DuckDB) for ``accepted_orders`` over the Silver tables.
ACCEPTED_ORDERS_SQL = """
WITH c AS (
  SELECT document_id, file_name, 1 AS prio, 'validation' AS source, order_json, validation_json
  FROM silver_validation WHERE validation_status IN ('VALID', 'WARNING')
  UNION ALL
  SELECT document_id, file_name, 2, 'correction', corrected_order_json, validation_json
  FROM silver_correction WHERE correction_status = 'CORRECTED'
)
SELECT document_id, file_name, source, order_json, validation_json
FROM (SELECT *, row_number() OVER (PARTITION BY document_id
        ORDER BY prio DESC, order_json DESC NULLS LAST, validation_json DESC NULLS LAST,
                 file_name DESC NULLS LAST) AS rn FROM c)
WHERE rn = 1
"""
