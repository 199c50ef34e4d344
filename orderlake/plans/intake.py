"""Intake jobs: extraction answers through parsing, routing, validation and repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import config
from orderlake.operators import audit, costs, matching, outbox, outcomes, repair, responses, validation
from orderlake.plans.gold import customers_unique, products_unique
from orderlake.session import cut_lineage
from orderlake.sources.tables import read_table


def raw_answers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_extractions").select(*responses.RAW_COLUMNS)


def routed(spark: SparkSession, folder: str) -> DataFrame:
    """Latest answer per document, parsed and routed, written once for its many readers."""
    return cut_lineage(responses.routed_latest(raw_answers(spark, folder)), "routed")


def order_validation(spark: SparkSession, folder: str) -> validation.Validation:
    orders, lines = validation.order_state(routed(spark, folder))
    return validation.validate(orders, lines, customers_unique(spark, folder), products_unique(spark, folder))


# ---------------------------------------------------------------- answers

def clean_response(spark: SparkSession, folder: str) -> DataFrame:
    return responses.clean_responses(raw_answers(spark, folder))


def parse_responses(spark: SparkSession, folder: str) -> DataFrame:
    return responses.parse_responses(raw_answers(spark, folder))


def confidence_gate(spark: SparkSession, folder: str) -> DataFrame:
    gated = responses.confidence_gate(responses.parse_answers(responses.latest_answers(raw_answers(spark, folder))))
    return gated.select("document_id", "response_id", "tipo_raw", "confidenza", "gated", "tipo")


def route_documents(spark: SparkSession, folder: str) -> DataFrame:
    return routed(spark, folder).select("document_id", "route", F.col("route_motivo").alias("motivo"))


def document_resend_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return responses.document_resend_dedup(read_table(spark, folder, "inbound_documents"),
                                           raw_answers(spark, folder))


def token_costs(spark: SparkSession, folder: str) -> DataFrame:
    return costs.token_costs(read_table(spark, folder, "agent_calls"))


def token_cost_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Calls, tokens and cost per UTC day and agent, each call counted once."""
    calls = read_table(spark, folder, "agent_calls")
    costed = costs.token_costs(calls).join(
        calls.dropDuplicates(["call_id"]).select("call_id", "called_at"), "call_id")
    return costs.daily_costs(costed)


def token_cost_per_order(spark: SparkSession, folder: str) -> DataFrame:
    return costs.token_cost_per_order(costs.token_costs(read_table(spark, folder, "agent_calls")))


# ---------------------------------------------------------------- matching

def answer_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document's latest answer among those that parse."""
    return matching.answer_lines(responses.latest_parsing_answers(raw_answers(spark, folder)))


def match_products(spark: SparkSession, folder: str) -> DataFrame:
    return matching.match_products(answer_lines(spark, folder), products_unique(spark, folder))


def resolve_customers(spark: SparkSession, folder: str) -> DataFrame:
    orders = routed(spark, folder).where(F.col("route") == "ordine")
    return matching.resolve_customers(orders.select("document_id", "cliente_raw"),
                                      customers_unique(spark, folder))


def customer_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Master names close to each order's customer name, with their similarities."""
    orders = routed(spark, folder).where(F.col("route") == "ordine")
    return matching.customer_candidates(orders.select("document_id", "cliente_raw"),
                                        customers_unique(spark, folder))


# ---------------------------------------------------------------- validation

def check_vat(spark: SparkSession, folder: str) -> DataFrame:
    return validation.check_vat(order_validation(spark, folder).order_facts)


def check_products(spark: SparkSession, folder: str) -> DataFrame:
    return validation.check_products(order_validation(spark, folder).facts)


def check_units(spark: SparkSession, folder: str) -> DataFrame:
    return validation.check_units(order_validation(spark, folder).facts)


def check_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return validation.check_numbers(order_validation(spark, folder).facts)


def check_prices(spark: SparkSession, folder: str) -> DataFrame:
    return validation.check_prices(order_validation(spark, folder).facts)


def check_required(spark: SparkSession, folder: str) -> DataFrame:
    v = order_validation(spark, folder)
    return validation.check_required(validation.stated_issues(v.orders), v.facts)


def check_line_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    v = order_validation(spark, folder)
    return validation.check_line_duplicates(validation.stated_issues(v.orders), v.facts)


def check_dates(spark: SparkSession, folder: str) -> DataFrame:
    return validation.check_dates(validation.stated_issues(order_validation(spark, folder).orders))


def line_validations(spark: SparkSession, folder: str) -> DataFrame:
    return order_validation(spark, folder).line_reports.drop("matched_product_description")


def order_status(spark: SparkSession, folder: str) -> DataFrame:
    return order_validation(spark, folder).order_reports.select(
        "document_id", "validation_status", "recommended_action", "n_errors", "n_warnings")


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    return order_validation(spark, folder).order_reports.select(*validation.REPORT_COLUMNS)



def extraction_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines of the documents' text that the extraction lost or read with another quantity."""
    return audit.extraction_audit(routed(spark, folder), read_table(spark, folder, "inbound_documents"),
                                  products_unique(spark, folder))


# ---------------------------------------------------------------- repair

def order_repairs(spark: SparkSession, folder: str,
                  max_attempts: int = config.MAX_REPAIR_ATTEMPTS) -> repair.RepairOutcome:
    orders, lines = validation.order_state(routed(spark, folder))
    return repair.validate_and_repair(orders, lines, customers_unique(spark, folder),
                                      products_unique(spark, folder), max_attempts)


def _first_round(spark: SparkSession, folder: str):
    v = order_validation(spark, folder)
    qty = repair.repair_quantities(v.orders, v.lines)
    corr = repair.correctability(v, qty)
    return v, qty, corr


def repair_quantities(spark: SparkSession, folder: str) -> DataFrame:
    orders, lines = validation.order_state(routed(spark, folder))
    return repair.repair_quantities(orders, lines)


def correctability(spark: SparkSession, folder: str) -> DataFrame:
    return _first_round(spark, folder)[2]


def repair_lines(spark: SparkSession, folder: str) -> DataFrame:
    v, qty, corr = _first_round(spark, folder)
    return repair.repair_line_rows(repair.repair_lines(v, corr, qty))


def repair_formats(spark: SparkSession, folder: str) -> DataFrame:
    v, _, corr = _first_round(spark, folder)
    return repair.repair_formats(v, corr).select("document_id", "data_ordine", "riferimento_cliente", "cliente")


def correction_log(spark: SparkSession, folder: str) -> DataFrame:
    return order_repairs(spark, folder).first_log


def validate_and_repair(spark: SparkSession, folder: str) -> DataFrame:
    return order_repairs(spark, folder).summary


def attempt_history(spark: SparkSession, folder: str) -> DataFrame:
    return order_repairs(spark, folder).history


def correctability_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every repair attempt's decision: whether the order could be corrected, and what blocked it."""
    return order_repairs(spark, folder).decisions


def review_queue(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.review_queue(routed(spark, folder), order_repairs(spark, folder))


def auto_approval_rate(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.auto_approval_rate(order_repairs(spark, folder).summary)


# ---------------------------------------------------------------- pricing and messages

def priced_lines(spark: SparkSession, folder: str) -> DataFrame:
    r = routed(spark, folder)
    lines = matching.answer_lines(r)
    matched = matching.match_products(lines, products_unique(spark, folder))
    return outbox.price_lines(matched, lines, r, products_unique(spark, folder))


def price_lines(spark: SparkSession, folder: str) -> DataFrame:
    return priced_lines(spark, folder)


def info_outbox(spark: SparkSession, folder: str) -> DataFrame:
    return outbox.info_outbox(routed(spark, folder))


def quote_outbox(spark: SparkSession, folder: str) -> DataFrame:
    return outbox.quote_outbox(routed(spark, folder), priced_lines(spark, folder))
