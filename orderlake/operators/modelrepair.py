"""Validating and correcting orders with the caller's own model functions.

Each round sends the open orders to a function in parallel tasks and records the answers,
so that an order is sent once per round, also if tasks or the whole job have to run again.
An unreadable answer never fails the job.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake import config
from orderlake.functions import jsonx
from orderlake.operators.calls import call_once, request_id
from orderlake.operators.responses import PARSE_FAILURE_PREFIX, clean_text
from orderlake.session import cut_lineage, scratch_path

#: Characters kept of an answer that can't be read.
EXCERPT = 300


@dataclass
class ModelRepair:
    """What the loop decided about each order, and every answer that led there."""
    summary: DataFrame   # document_id, final_status, validator_calls, corrector_calls, correggibile, order_json
    attempts: DataFrame  # document_id, tentativo, passo, leggibile, esito, estratto


def _ask(orders: DataFrame, call: Callable[..., str], attempt: int, arguments: list[str], name: str,
         record: str) -> DataFrame:
    """``orders`` with the cleaned ``answer`` of the function, and ``_obj``, its JSON object (null: unreadable)."""
    given = ["document_id", "attempt", *arguments]
    orders = orders.select("document_id", F.lit(attempt).alias("attempt"), *arguments)
    done = call_once(orders, given, call, record, name)
    raw = F.coalesce("answer", "error", F.lit(""))
    answered = cut_lineage(orders.withColumn("request_id", request_id(*given, kind=name)).join(done, "request_id").select(
        "document_id", *arguments, F.coalesce(clean_text(raw), F.lit("")).alias("answer")), name)
    return jsonx.computed_once(answered, _obj=jsonx.strict_object(F.col("answer")))


def _attempt(answers: DataFrame, attempt: int, step: str, outcome: str) -> DataFrame:
    readable = F.col("_obj").isNotNull()
    return answers.select(
        "document_id", F.lit(attempt).alias("tentativo"), F.lit(step).alias("passo"), readable.alias("leggibile"),
        F.col(outcome).cast("string").alias("esito"),
        F.when(~readable, F.substring("answer", 1, EXCERPT)).alias("estratto"))


def repair_with_models(orders: DataFrame, validator: Callable[[str, int, str], str],
                       corrector: Callable[[str, int, str, str], str],
                       max_attempts: int = config.MAX_REPAIR_ATTEMPTS, record: str | None = None) -> ModelRepair:
    """Validate each order; while it is INVALID, correct and validate it again, ``max_attempts`` times at most.

    ``orders`` has ``document_id`` and ``order_json``. ``validator(document_id, attempt,
    order_json)`` answers with a JSON object holding ``validation_status``; anything but
    VALID or WARNING means INVALID, and so does an unreadable answer. ``corrector(document_id,
    attempt, order_json, report_json)`` answers with ``correggibile`` and ``ordine_corretto``;
    unless ``correggibile`` is true, the order leaves the loop unchanged. Calls are kept in the
    folder ``record``: with the same folder, a run after a failure doesn't repeat answered ones.
    """
    record = record or scratch_path(orders.sparkSession, "model-calls")
    validations, corrections, attempts = [], [], []
    for attempt in range(max_attempts + 1):
        answers = _ask(orders, validator, attempt, ["order_json"], "model-validation", record)
        status = jsonx.text_field(F.col("_obj"), "validation_status")
        unread = F.to_json(F.struct(F.lit("INVALID").alias("validation_status"), F.concat(
            F.lit(PARSE_FAILURE_PREFIX), F.substring("answer", 1, EXCERPT)).alias("motivo")))
        answers = answers.withColumn(
            "status", F.when(status.isin("VALID", "WARNING"), status).otherwise(F.lit("INVALID"))).withColumn(
            "report_json", F.when(F.col("_obj").isNull(), unread).otherwise(F.col("answer")))
        validations.append(answers.select("document_id", F.lit(attempt).alias("tentativo"), "status", "order_json"))
        attempts.append(_attempt(answers, attempt, "validazione", "status"))
        if attempt == max_attempts:
            break
        answers = _ask(answers.where(F.col("status") == "INVALID"), corrector, attempt + 1,
                       ["order_json", "report_json"], "model-correction", record)
        answers = answers.withColumn("correggibile", F.coalesce(
            F.try_variant_get("_obj", "$.correggibile", "boolean"), F.lit(False)))
        corrections.append(answers.select("document_id", F.lit(attempt + 1).alias("tentativo"), "correggibile"))
        attempts.append(_attempt(answers, attempt + 1, "correzione", "correggibile"))
        orders = answers.where("correggibile").select("document_id", F.coalesce(
            jsonx.text_field(F.col("_obj"), "ordine_corretto"), "order_json").alias("order_json"))

    final = reduce(DataFrame.unionByName, validations).groupBy("document_id").agg(
        F.max_by(F.struct("status", "order_json"), "tentativo").alias("_last"),
        F.count(F.lit(1)).cast("int").alias("validator_calls"))
    every = reduce(DataFrame.unionByName, attempts)
    if not corrections:
        decided = final.select("document_id", F.lit(0).alias("_calls"), F.lit(None).cast("boolean")
                               .alias("correggibile")).limit(0)
    else:
        decided = reduce(DataFrame.unionByName, corrections).groupBy("document_id").agg(
            F.count(F.lit(1)).alias("_calls"), F.max_by("correggibile", "tentativo").alias("correggibile"))
    return ModelRepair(final.join(decided, "document_id", "left").select(
        "document_id", F.col("_last.status").alias("final_status"), "validator_calls",
        F.coalesce("_calls", F.lit(0)).cast("int").alias("corrector_calls"), "correggibile",
        F.col("_last.order_json").alias("order_json")), every)


def order_total(order_json: Column) -> Column:
    """Sum of the numeric ``importo`` of an order's lines, as double (0 if none)."""
    lines = F.try_variant_get(F.try_parse_json(order_json), "$.righe", "array<variant>")
    amounts = F.transform(lines, lambda x: jsonx.json_number(jsonx.field(x, "importo")))
    zero = F.lit(0).cast("decimal(38,9)")
    return F.coalesce(F.aggregate(amounts, zero, lambda total, x: (total + F.coalesce(x, zero)).cast(
        "decimal(38,9)")), zero).cast("double")
