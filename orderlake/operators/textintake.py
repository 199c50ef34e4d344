"""Model-free intake of document text: classify, extract fields, match and price lines.

These are deterministic stand-ins for the extraction model on documents whose
text layer is a labelled layout: an opening request phrase, ``Da:``,
``P.IVA:``, ``Rif. ordine:``, ``Data:`` lines, a ``|``-separated line table and
``Note:``. They produce the same record shape as a model answer, so the
records can go through the same parsing, validation and repair.

Classification scores the opening lines (before the line table) against a
fixed table of weighted keywords: tokens are exploded, joined with the small
keyword table, summed per type, and the best type wins with confidence equal
to its share of the score. That share says which of two labels is surer, but not how
often such a label is right: ``calibrate`` learns this from documents with known types.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.dates import iso_date, tidy_date
from orderlake.functions.text import strip_ws
from orderlake.operators.matching import match_products
from orderlake.session import cut_lineage

# Weighted keywords of each request type, as they appear in Italian purchase
# documents: (keyword, type, weight).
KEYWORDS = [
    ("ordine", "ordine", 2.0), ("confermiamo", "ordine", 2.0), ("acquisto", "ordine", 2.0),
    ("evadere", "ordine", 2.0), ("fornitura", "ordine", 1.0), ("trasmettiamo", "ordine", 1.0),
    ("ordiniamo", "ordine", 3.0),
    ("offerta", "quotazione", 1.5), ("preventivo", "quotazione", 3.0), ("quotarci", "quotazione", 3.0),
    ("quotazione", "quotazione", 3.0), ("prezzi", "quotazione", 1.0),
    ("informazioni", "info", 3.0), ("specifiche", "info", 3.0), ("sapere", "info", 2.0),
    ("disponibilità", "info", 1.0), ("chiediamo", "info", 1.0),
    ("illeggibile", "umano", 4.0), ("scansione", "umano", 2.0), ("contestiamo", "umano", 3.0),
    ("danneggiata", "umano", 3.0), ("reclamo", "umano", 3.0),
]

LINE_RE = r"^\s*([^|]*)\|([^|]*)\|([^|]*)\|([^|]*)$"
HEADER_RE = r"(?i)^\s*codice\s*\|"


def keyword_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(KEYWORDS, "keyword string, tipo string, weight double")


def _intent_text(body):
    """Text before the line table, without the labelled header fields."""
    head = F.regexp_replace(body, r"(?is)\n\s*codice\s*\|.*$", "")
    return F.regexp_replace(head, r"(?im)^(da|p\.?\s*iva|rif\.?\s*ordine|data):.*$", "")


def calibrate(classified: DataFrame, known: DataFrame) -> IsotonicRegressionModel | None:
    """How often labels of each confidence are right; null if no document's type is known.

    ``classified`` is the uncalibrated result of ``classify_documents``, and ``known`` has
    ``document_id`` and ``label``. The share of right labels never falls as confidence grows.
    """
    right = F.coalesce(F.col("tipo") == F.col("label"), F.lit(False)).cast("double")
    past = cut_lineage(classified.join(known, "document_id").groupBy("confidenza").agg(
        F.avg(right).alias("right"), F.count(F.lit(1)).cast("double").alias("n")), "past-labels")
    if past.isEmpty():
        return None
    return IsotonicRegression(featuresCol="confidenza", labelCol="right", weightCol="n").fit(past)


def classify_documents(docs: DataFrame, keywords: DataFrame,
                       calibration: IsotonicRegressionModel | None = None) -> DataFrame:
    """Request type and confidence per document; no keyword at all means human review.

    With a ``calibration`` the confidence is the expected share of right labels.
    """
    distinct = docs.select("document_id", "body_text").dropDuplicates(["document_id"])
    tokens = distinct.select(
        "document_id",
        F.explode(F.regexp_extract_all(F.lower(_intent_text(F.col("body_text"))),
                                       F.lit(r"([\p{L}\p{Nd}]+)"), 1)).alias("keyword"))
    scores = (tokens.join(F.broadcast(keywords), "keyword")
              .groupBy("document_id", "tipo").agg(F.sum("weight").alias("score")))
    best = scores.groupBy("document_id").agg(
        F.max_by(F.struct("score", "tipo"), F.struct("score", "tipo")).alias("_best"),
        F.sum("score").alias("_total"))
    out = distinct.select("document_id").join(best, "document_id", "left")
    labelled = out.select(
        "document_id",
        F.coalesce(F.col("_best.tipo"), F.lit("umano")).alias("tipo"),
        F.coalesce(F.round(F.col("_best.score") / F.col("_total"), 2), F.lit(0.0)).alias("confidenza"),
    )
    if calibration is None:
        return labelled
    return calibration.transform(labelled).select("document_id", "tipo", F.round("prediction", 2).alias("confidenza"))


def _labelled(body, label_re: str):
    value = F.regexp_extract(body, rf"(?im)^[ \t]*{label_re}[ \t]*:[ \t]*(.*?)[ \t\r]*$", 1)
    return F.when(value != "", value)


def extract_order_fields(docs: DataFrame) -> DataFrame:
    """Customer, VAT, reference, ISO date, notes and line items of each document's text."""
    distinct = docs.select("document_id", "file_name", "body_text").dropDuplicates(["document_id"])
    body = F.col("body_text")
    raw_date = _labelled(body, r"data")
    tidy = tidy_date(raw_date)
    header = distinct.select(
        "document_id", "file_name",
        _labelled(body, r"da").alias("cliente_raw"),
        _labelled(body, r"p\.?\s*iva").alias("partita_iva"),
        _labelled(body, r"rif\.?\s*ordine").alias("riferimento_cliente"),
        F.when(iso_date(tidy).isNotNull(), tidy).alias("data_ordine"),
        _labelled(body, r"note").alias("note"),
    )
    rows = distinct.select("document_id", F.posexplode(F.split(body, "\n")).alias("_pos", "_row")).where(
        F.col("_row").rlike(LINE_RE) & ~F.col("_row").rlike(HEADER_RE))
    parts = [F.regexp_extract(F.col("_row"), LINE_RE, i) for i in range(1, 5)]
    qty_text = F.regexp_replace(strip_ws(parts[2]), ",", ".")
    items = rows.select(
        "document_id", "_pos",
        F.struct(
            F.lower(strip_ws(parts[1])).alias("descrizione_raw"),
            F.when(strip_ws(parts[0]) != "", strip_ws(parts[0])).alias("codice"),
            F.when(qty_text.rlike(r"^[0-9]+(\.[0-9]+)?$"), qty_text.try_cast("decimal(12,3)")).alias("quantita"),
            F.when(strip_ws(parts[3]) != "", strip_ws(parts[3])).alias("unita"),
        ).alias("_item"))
    per_doc = items.groupBy("document_id").agg(
        F.array_sort(F.collect_list(F.struct("_pos", "_item"))).alias("_items"))
    return header.join(per_doc, "document_id", "left").select(
        "document_id", "file_name", "cliente_raw", "partita_iva", "riferimento_cliente", "data_ordine", "note",
        F.coalesce(F.transform("_items", lambda x: x["_item"]),
                   F.array().cast("array<struct<descrizione_raw:string,codice:string,"
                                  "quantita:decimal(12,3),unita:string>>")).alias("righe"))


def document_text_intake(docs: DataFrame, keywords: DataFrame, products_unique: DataFrame,
                         calibration: IsotonicRegressionModel | None = None) -> DataFrame:
    """Typed extraction record per document, as an extraction model would answer.

    Lines of orders and quotes are matched to the catalog (code first, then
    description) and priced at list; ``answer_json`` is the record as JSON, in
    the answer shape the parsing and validation steps read.
    """
    cls = classify_documents(docs, keywords, calibration)
    fields = extract_order_fields(docs)
    lines = fields.select("document_id", F.posexplode("righe").alias("_pos", "_l")).select(
        "document_id", (F.col("_pos") + 1).cast("int").alias("line_number"),
        F.col("_l.descrizione_raw").alias("descrizione_raw"), F.col("_l.codice").alias("codice"),
        F.col("_l.quantita").alias("quantita"), F.col("_l.unita").alias("unita"))
    matched = match_products(lines, products_unique)
    prod = products_unique.select(F.col("codice").alias("matched_code"), F.col("descrizione").alias("_desc"),
                                  F.col("prezzo_listino").alias("_price"))
    priced = (
        lines.join(matched, ["document_id", "line_number"]).join(prod, "matched_code", "left")
        .withColumn("_amount", F.round(F.col("quantita") * F.col("_price"), 2).try_cast("decimal(18,2)"))
    )
    item = F.struct(
        F.col("descrizione_raw"), F.col("matched_code").alias("codice"), F.col("_desc").alias("descrizione"),
        F.col("quantita"), F.col("unita"), F.col("_price").alias("prezzo_unitario"),
        F.col("_amount").alias("importo"))
    per_doc = priced.groupBy("document_id").agg(
        F.array_sort(F.collect_list(F.struct("line_number", item.alias("_i")))).alias("_items"),
        F.sum("_amount").alias("_total"))
    df = fields.drop("righe").join(cls, "document_id").join(per_doc, "document_id", "left")
    with_lines = F.col("tipo").isin("ordine", "quotazione")
    item_type = per_doc.schema["_items"].dataType.elementType["_i"].dataType.simpleString()
    righe = F.when(with_lines, F.coalesce(F.transform("_items", lambda x: x["_i"]),
                                          F.array().cast(f"array<{item_type}>")))
    total = F.when(with_lines, F.coalesce(F.col("_total"), F.lit(0).cast("decimal(18,2)")))
    record = F.struct(
        "tipo", "confidenza", "cliente_raw", "riferimento_cliente", "data_ordine", "partita_iva",
        righe.alias("righe"), total.alias("totale"), "note",
        F.when(F.col("tipo") == "umano", F.lit("classificazione incerta dal testo")).alias("motivo"))
    return df.select(
        "document_id", "file_name", "tipo", "confidenza", "cliente_raw", "riferimento_cliente",
        "data_ordine", "partita_iva", "note",
        F.when(with_lines, F.coalesce(F.size("_items"), F.lit(0))).cast("int").alias("n_righe"),
        total.alias("totale"),
        F.to_json(record, {"ignoreNullFields": "false"}).alias("answer_json"))
