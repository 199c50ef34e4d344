"""Model-facing extraction: master context, request rows and batch calls.

The master context is the text block a model receives about the masters. It
is one value per master by definition, so its final concatenation happens in
one task; lines are rendered and sorted by Spark before that.

``batch_extract`` hands each request to a caller-supplied function in parallel
tasks and records every answer, so that no answered call is made again.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.calls import call_once, request_id
from orderlake.session import cut_lineage, scratch_path

DATA_URI_PREFIX = "data:application/pdf;base64,"


def _field(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def product_line() -> Column:
    """A catalog row as a line of text, fields as stored."""
    return F.concat_ws(" | ", _field("codice"), _field("descrizione"), _field("categoria"), _field("unita_misura"),
                       F.coalesce(F.col("prezzo_listino").cast("decimal(18,4)").cast("string"), F.lit("")))


def customer_line() -> Column:
    """A customer row as a line of text, fields as stored."""
    return F.concat_ws(" | ", _field("id"), _field("ragione_sociale"), _field("partita_iva"), _field("citta"),
                       _field("email"))


def context_lines(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every master row as a ``line`` of its ``kind``, 'catalogo' or 'clienti'."""
    return (products.select(F.lit("catalogo").alias("kind"), product_line().alias("line"))
            .unionByName(customers.select(F.lit("clienti").alias("kind"), customer_line().alias("line"))))


def master_context(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Two rows, 'catalogo' and 'clienti': sorted pipe-separated lines joined by newlines."""
    return context_lines(customers, products).groupBy("kind").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.expr("listagg(line, '\\n') WITHIN GROUP (ORDER BY line)").alias("context"))


def model_requests(files: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One request per document file: base64 data URI and the size of the master context.

    ``files`` has document_id, file_name and content (bytes). The size is added up from the
    master's lines and the line ends between them, without building the text.
    """
    chars = F.sum(F.length("line") + 1) - F.count_distinct("kind")
    size = context_lines(customers, products).agg(chars.cast("bigint")).scalar()
    uri = F.concat(F.lit(DATA_URI_PREFIX), F.regexp_replace(F.base64(F.col("content")), "[\\r\\n]", ""))
    return files.select("document_id", "file_name", uri.alias("data_uri"), size.alias("context_chars"))


def batch_extract(requests: DataFrame, extract: Callable[..., dict], record: str | None = None,
                  partitions: int | None = None) -> DataFrame:
    """Call ``extract(document_id, file_name, data_uri)`` once for every request, in parallel tasks.

    Requests with a ``context`` column (the master rows that the document may concern, see
    ``operators.context``) pass it as a fourth argument.
    ``extract`` returns a dict with ``raw_text``, ``input_tokens`` and
    ``output_tokens``. An exception becomes the row's ``error`` instead of
    failing the job. Calls are kept in the folder ``record``: with the same folder, a
    later run sends only requests that have no answer yet (see ``operators.calls``).
    """
    arguments = ["document_id", "file_name", "data_uri"] + ["context"] * ("context" in requests.columns)
    record = record or scratch_path(requests.sparkSession, "model-calls")
    requests = cut_lineage(requests, "requests")  # read for the calls and for their answers
    done = call_once(requests, arguments, lambda *given: json.dumps(extract(*given)), record, "extract",
                     partitions=partitions)
    answer = F.from_json("answer", "raw_text string, input_tokens bigint, output_tokens bigint")
    return requests.select("document_id", "file_name", request_id(*arguments, kind="extract").alias("request_id")).join(
        done, "request_id").withColumn("answer", answer).select("document_id", "file_name", "answer.*", "error")
