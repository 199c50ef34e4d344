"""Extraction answers: cleaning, strict parsing, confidence gate and routing.

A bad answer never fails the job: it becomes a human-review record that
quotes the start of the text. Parsing uses Spark's variant type, so every
field is read from one parse per answer inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake import config
from orderlake.functions import jsonx
from orderlake.functions.text import strip_ws

RAW_COLUMNS = ["response_id", "document_id", "file_name", "received_at", "raw_text"]
PARSE_FAILURE_PREFIX = "Errore parsing JSON. Risposta raw: "


def clean_text(raw: Column) -> Column:
    """Text of an answer with a surrounding code fence and a lower-case json tag removed.

    The text is stripped of white space; if it then starts with three
    backticks, only the text up to the next three backticks (or the end) is
    kept, a leading lower-case ``json`` is dropped, and it is stripped again.
    """
    t = strip_ws(raw)
    inner = F.substring_index(F.substring(t, 4, 1 << 30), "```", 1)
    inner = F.when(inner.startswith("json"), F.substring(inner, 5, 1 << 30)).otherwise(inner)
    return F.when(t.startswith("```"), strip_ws(inner)).otherwise(t)


def distinct_responses(raw: DataFrame) -> DataFrame:
    """One row per response_id; rows sharing a response_id are identical copies."""
    return raw.dropDuplicates(["response_id"])


def latest_answers(raw: DataFrame) -> DataFrame:
    """Per document, the answer with the greatest response_id (later answers win)."""
    cols = [c for c in RAW_COLUMNS if c != "document_id"]
    return (
        raw.groupBy("document_id")
        .agg(F.max_by(F.struct(*cols), F.col("response_id")).alias("_a"))
        .select("document_id", *[F.col(f"_a.{c}").alias(c) for c in cols])
    )


def parse_answers(answers: DataFrame) -> DataFrame:
    """Typed extraction record per answer, keeping the parsed object as ``_obj``.

    Failed parses get tipo 'umano', confidence 0 and a motivo quoting the first
    300 characters of the cleaned text.
    """
    df = jsonx.computed_once(answers, cleaned=clean_text(F.col("raw_text")))
    df = jsonx.computed_once(df, _obj=jsonx.strict_object(F.col("cleaned")))
    o = F.col("_obj")
    ok = o.isNotNull()
    righe = F.try_variant_get(o, "$.righe", "array<variant>")

    def when_ok(c: Column) -> Column:
        return F.when(ok, c)

    return df.select(
        *[c for c in answers.columns if c != "raw_text"],
        "cleaned",
        ok.alias("parse_ok"),
        F.when(ok, jsonx.text_field(o, "tipo")).otherwise(F.lit("umano")).alias("tipo"),
        F.when(ok, jsonx.json_number(jsonx.field(o, "confidenza"), "double"))
        .otherwise(F.lit(0.0)).alias("confidenza"),
        when_ok(jsonx.text_field(o, "cliente_raw")).alias("cliente_raw"),
        when_ok(jsonx.text_field(o, "riferimento_cliente")).alias("riferimento_cliente"),
        when_ok(jsonx.text_field(o, "data_ordine")).alias("data_ordine"),
        when_ok(jsonx.text_field(o, "partita_iva")).alias("partita_iva"),
        when_ok(F.when(righe.isNotNull(), F.size(righe))).cast("int").alias("n_righe"),
        when_ok(jsonx.text_field(o, "note")).alias("note"),
        F.when(ok, jsonx.text_field(o, "motivo")).otherwise(
            F.concat(F.lit(PARSE_FAILURE_PREFIX), F.substring(F.col("cleaned"), 1, 300))).alias("motivo"),
        when_ok(jsonx.text_field(o, "risposta")).alias("risposta"),
        F.col("file_name").alias("fonte"),
        "_obj",
    )


PARSED_COLUMNS = [
    "response_id", "document_id", "parse_ok", "tipo", "confidenza", "cliente_raw",
    "riferimento_cliente", "data_ordine", "partita_iva", "n_righe", "note", "motivo", "fonte",
]


def parse_responses(raw: DataFrame) -> DataFrame:
    """Every distinct answer parsed, with the human-review fallback for bad JSON."""
    return parse_answers(distinct_responses(raw)).select(*PARSED_COLUMNS)


def clean_responses(raw: DataFrame) -> DataFrame:
    """Every distinct answer with its cleaned text."""
    return distinct_responses(raw).select("response_id", "document_id",
                                          clean_text(F.col("raw_text")).alias("cleaned"))


def confidence_gate(parsed_latest: DataFrame, threshold: float = config.CONFIDENCE_THRESHOLD) -> DataFrame:
    """Send answers below the confidence threshold to human review; the threshold itself passes."""
    conf = F.col("confidenza")
    gated = ~F.col("tipo_raw").eqNullSafe("umano") & (conf.isNull() | (conf < F.lit(threshold)))
    return (
        parsed_latest.withColumnRenamed("tipo", "tipo_raw")
        .withColumn("gated", gated)
        .withColumn("tipo", F.when(F.col("gated"), F.lit("umano")).otherwise(F.col("tipo_raw")))
    )


def route_documents(gated: DataFrame) -> DataFrame:
    """Add ``route``: the gated tipo when it is a known type, else the passthrough route.

    Human-review documents carry their reason in ``route_motivo``: the gate's
    reason, the answer's own, or a default when it gives none.
    """
    route = F.when(F.col("tipo").isin(*config.KNOWN_ROUTES), F.col("tipo")).otherwise(
        F.lit(config.PASSTHROUGH_ROUTE))
    reason = F.when(F.col("gated"), F.lit(config.LOW_CONFIDENCE_REASON)).otherwise(
        F.coalesce(F.col("motivo"), F.lit(config.DEFAULT_REVIEW_REASON)))
    return gated.withColumn("route", route).withColumn(
        "route_motivo", F.when(F.col("route") == "umano", reason))


def latest_parsing_answers(raw: DataFrame) -> DataFrame:
    """Per document, the parsed answer with the greatest response_id among those that parse."""
    parsed = parse_answers(distinct_responses(raw)).where(F.col("parse_ok"))
    cols = [c for c in parsed.columns if c != "document_id"]
    return (parsed.groupBy("document_id")
            .agg(F.max_by(F.struct(*cols), F.col("response_id")).alias("_a"))
            .select("document_id", *[F.col(f"_a.{c}").alias(c) for c in cols]))


def routed_latest(raw: DataFrame, threshold: float = config.CONFIDENCE_THRESHOLD) -> DataFrame:
    """Latest answer per document, parsed, gated and routed."""
    return route_documents(confidence_gate(parse_answers(latest_answers(raw)), threshold))


def document_resend_dedup(inbound: DataFrame, raw: DataFrame) -> DataFrame:
    """Per document id: file copies, distinct answers, redelivered rows and the kept answer."""
    files = inbound.groupBy("document_id").agg(F.count(F.lit(1)).alias("file_copies"))
    answers = raw.groupBy("document_id").agg(
        F.count_distinct("response_id").alias("answers"),
        F.count(F.lit(1)).alias("_rows"),
        F.max("response_id").alias("kept_response_id"),
    )
    both = files.join(answers, "document_id", "full_outer")
    return both.select(
        "document_id",
        F.coalesce(F.col("file_copies"), F.lit(0)).cast("bigint").alias("file_copies"),
        F.coalesce(F.col("answers"), F.lit(0)).cast("bigint").alias("answers"),
        (F.coalesce(F.col("_rows"), F.lit(0)) - F.coalesce(F.col("answers"), F.lit(0)))
        .cast("bigint").alias("redeliveries"),
        F.col("kept_response_id"),
        F.col("file_copies").isNotNull().alias("has_text"),
        F.col("_rows").isNotNull().alias("has_answer"),
    )


# Reference SQL (DuckDB) for ``document_resend_dedup`` over the raw tables.
DOCUMENT_RESEND_DEDUP_SQL = """
WITH f AS (SELECT document_id, COUNT(*) AS file_copies FROM inbound_documents GROUP BY document_id),
a AS (SELECT document_id, COUNT(DISTINCT response_id) AS answers, COUNT(*) AS n_rows,
             MAX(response_id) AS kept_response_id
      FROM raw_extractions GROUP BY document_id)
SELECT COALESCE(f.document_id, a.document_id) AS document_id,
       COALESCE(f.file_copies, 0) AS file_copies, COALESCE(a.answers, 0) AS answers,
       COALESCE(a.n_rows, 0) - COALESCE(a.answers, 0) AS redeliveries, a.kept_response_id,
       f.document_id IS NOT NULL AS has_text, a.document_id IS NOT NULL AS has_answer
FROM f FULL OUTER JOIN a ON f.document_id = a.document_id
"""
