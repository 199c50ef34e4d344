"""Validation rules, the repair loop and its laws on orders with planted faults.

Orders, customers and products here are made up for the tests.
"""

import json

import pytest
from pyspark.sql import functions as F

from orderlake.operators import outcomes, repair, responses, validation
from tests.helpers import by_key, customers, line, order_answer, products, raw_answers

ORDERS = {
    # document: (answer fields, expected first status)
    "OK": (dict(righe=[line(), line("FER-0000002", 3, 5.0, 15.0, "conf", "rondella m8")]), "VALID"),
    "MINOR": (dict(righe=[line(price=10.2, amount=20.4)]), "WARNING"),
    "MAJOR5": (dict(righe=[line(price=10.5, amount=21.0)]), "INVALID"),
    "UNIT": (dict(righe=[line(unit="KG")]), "WARNING"),
    "UNITCASE": (dict(righe=[line(unit=" PZ ")]), "VALID"),
    "NOQTY": (dict(righe=[line(qty=None, amount=None)], note="FER-0000001 x 4, grazie"), "INVALID"),
    "NOQTY2": (dict(righe=[line(qty=None, amount=None)], note="fer-0000001 X 4 e FER-0000001 x 5"), "INVALID"),
    "ZERO": (dict(righe=[line(qty=0, amount=0)]), "INVALID"),
    "AMOUNT": (dict(righe=[line(amount=30.0)]), "INVALID"),
    "STRNUM": (dict(righe=[line(qty="2", price="10.0", amount="20.00")]), "VALID"),
    "BADNUM": (dict(righe=[line(price="10,0")]), "INVALID"),
    "UNKNOWN": (dict(righe=[line(code="NON_TROVATO")]), "INVALID"),
    "NOCODE": (dict(righe=[line(code="  ")]), "INVALID"),
    "EMPTYLINE": (dict(righe=[line(), {"descrizione_raw": " ", "codice": None}]), "WARNING"),
    "NOLINES": (dict(righe=[]), "WARNING"),
    "DUP": (dict(righe=[line(), line(qty=2.0)]), "WARNING"),
    "DATE": (dict(righe=[line()], data_ordine="05/01/2026"), "WARNING"),
    "BADDATE": (dict(righe=[line()], data_ordine="2026-02-30"), "WARNING"),
    "FUZZY": (dict(righe=[line()], cliente_raw="ALFA  FORNITURE srl."), "VALID"),
    "TYPO": (dict(righe=[line()], cliente_raw="Alfa Fornitur SRL"), "VALID"),
    "NOBODY": (dict(righe=[line()], cliente_raw="Zeta Impianti"), "INVALID"),
    "MISSING": (dict(righe=[line()], cliente_raw="   "), "INVALID"),
    "VAT": (dict(righe=[line()], partita_iva="IT 0000000000 9"), "INVALID"),
    "VATOK": (dict(righe=[line()], partita_iva=" it00000000001"), "VALID"),
    "ZEROLIST": (dict(righe=[line("UTE-0000004", 1, 1.0, 1.0, "pz")]), "INVALID"),
}


@pytest.fixture(scope="module")
def state(spark):
    rows = [(i + 1, doc, order_answer(**fields)) for i, (doc, (fields, _)) in enumerate(ORDERS.items())]
    routed = responses.routed_latest(raw_answers(spark, rows))
    orders, lines = validation.order_state(routed)
    cu = customers(spark)
    pu = products(spark)
    from orderlake.sources.masters import unique_customers, unique_products
    return routed, orders, lines, unique_customers(cu), unique_products(pu)


def test_first_statuses(state):
    _, orders, lines, cu, pu = state
    v = validation.validate(orders, lines, cu, pu)
    got = {r["document_id"]: r["validation_status"] for r in v.order_reports.collect()}
    assert got == {doc: status for doc, (_, status) in ORDERS.items()}


def test_issue_details(state):
    _, orders, lines, cu, pu = state
    v = validation.validate(orders, lines, cu, pu)
    reports = by_key(v.order_reports.collect(), "document_id")
    assert reports["MAJOR5"]["blocking_issues"] == ["L1:PRICE_MAJOR"]
    assert reports["MINOR"]["review_required"] == ["L1:PRICE_MINOR"]
    assert reports["NOQTY"]["blocking_issues"] == ["L1:QTY_MISSING"]
    assert reports["ZERO"]["blocking_issues"] == ["L1:QTY_INVALID"]
    assert reports["AMOUNT"]["blocking_issues"] == ["L1:AMOUNT_MISMATCH"]
    assert reports["BADNUM"]["blocking_issues"] == ["L1:NUMBER_INVALID"]
    assert reports["UNKNOWN"]["blocking_issues"] == ["L1:PRODUCT_UNKNOWN"]
    assert reports["NOCODE"]["blocking_issues"] == ["L1:PRODUCT_MISSING"]
    assert reports["EMPTYLINE"]["review_required"] == ["L2:LINE_EMPTY"]
    assert reports["NOLINES"]["review_required"] == ["LINE_EMPTY"]
    assert reports["DUP"]["review_required"] == ["L2:LINE_DUPLICATE"]
    assert reports["DATE"]["review_required"] == ["DATE_INVALID"]
    assert reports["NOBODY"]["blocking_issues"] == ["CUSTOMER_UNKNOWN"]
    assert reports["MISSING"]["blocking_issues"] == ["CUSTOMER_MISSING"]
    assert reports["VAT"]["blocking_issues"] == ["VAT_MISMATCH"]
    assert reports["ZEROLIST"]["blocking_issues"] == ["L1:PRICE_MAJOR"]
    assert reports["UNIT"]["review_required"] == ["L1:UNIT_MISMATCH"]
    cust = by_key(v.customers.collect(), "document_id")
    assert cust["FUZZY"]["status"] == "EXACT"
    assert cust["TYPO"]["status"] == "FUZZY" and cust["TYPO"]["matched_customer_id"] == "CLI-0000001"
    assert 0.85 <= cust["TYPO"]["confidence"] < 1
    assert cust["MISSING"]["status"] == "MISSING" and cust["NOBODY"]["status"] == "UNKNOWN"
    report = json.loads(reports["MAJOR5"]["report_json"])
    assert report["summary"]["recommended_action"] == "REJECT"
    assert report["line_validations"][0]["issues"] == ["PRICE_MAJOR"]


def test_repair_loop_outcomes(state):
    _, orders, lines, cu, pu = state
    out = repair.validate_and_repair(orders, lines, cu, pu)
    summary = by_key(out.summary.collect(), "document_id")
    assert summary["MAJOR5"]["final_status"] == "VALID" and summary["MAJOR5"]["attempts"] == 1
    assert summary["AMOUNT"]["final_status"] == "VALID" and summary["AMOUNT"]["correggibile"]
    assert summary["BADNUM"]["final_status"] == "VALID"
    assert summary["NOQTY"]["final_status"] == "VALID"
    assert summary["NOQTY2"]["final_status"] == "INVALID" and summary["NOQTY2"]["correggibile"] is False
    assert summary["ZERO"]["final_status"] == "INVALID" and summary["ZERO"]["attempts"] == 0
    assert summary["UNKNOWN"]["correggibile"] is False
    assert summary["OK"]["correggibile"] is None and summary["OK"]["attempts"] == 0
    assert all(r["lines_final"] == len(ORDERS[d][0]["righe"]) for d, r in summary.items())
    decisions = by_key(out.last_correctability.collect(), "document_id")
    assert decisions["ZERO"]["motivo"] == "QTY_INVALID"
    assert decisions["NOBODY"]["motivo"] == "CUSTOMER_UNKNOWN"
    every = by_key(out.decisions.collect(), "document_id", "tentativo")
    assert every["ZERO", 1]["motivo"] == "QTY_INVALID" and ("ZERO", 2) not in every
    assert every["MAJOR5", 1]["correggibile"] and every["MAJOR5", 1]["motivo"] is None
    assert {d for d, n in every if n == 1} == {d for d, (_, status) in ORDERS.items() if status == "INVALID"}
    history = out.history.where(F.col("document_id") == "ZERO").orderBy("tentativo").collect()
    assert [(h["tentativo"], h["has_correction"], h["correggibile"], h["validation_status"]) for h in history] == [
        (0, False, None, "INVALID"), (1, True, False, None)]
    log = by_key(out.first_log.collect(), "document_id", "field")
    assert log[("MAJOR5", "prezzo_unitario")]["old_value"] == "10.5"
    assert log[("MAJOR5", "prezzo_unitario")]["new_value"] == "10"
    assert log[("NOQTY", "quantita")]["new_value"] == "4"
    assert ("MAJOR5", "unita") not in log


def test_repair_is_idempotent_and_keeps_valid_lines(state, spark):
    _, orders, lines, cu, pu = state
    out = repair.validate_and_repair(orders, lines, cu, pu)
    again = repair.validate_and_repair(out.final_orders, out.final_lines, cu, pu)
    first = {r["document_id"]: r["final_status"] for r in out.summary.collect()}
    second = {r["document_id"]: r["final_status"] for r in again.summary.collect()}
    assert first == second
    assert again.first_log.where(F.col("field").isin("unita", "quantita", "prezzo_unitario", "importo")).count() == 0
    # VALID lines are never touched: the OK order's lines are byte-identical JSON
    before = outcomes.order_json(orders, lines).where(F.col("document_id") == "OK").first()["order_json"]
    after = outcomes.order_json(out.final_orders, out.final_lines).where(F.col("document_id") == "OK") \
        .first()["order_json"]
    assert before == after


def test_intake_outcomes_and_queue(state):
    routed, orders, lines, cu, pu = state
    out = repair.validate_and_repair(orders, lines, cu, pu)
    res = by_key(outcomes.intake_outcomes(routed, out).collect(), "document_id")
    assert res["MAJOR5"]["correction_status"] == "CORRECTED" and res["MAJOR5"]["exported"]
    assert res["ZERO"]["correction_status"] == "MANUAL" and res["ZERO"]["queued"]
    assert res["MINOR"]["queued"] and not res["MINOR"]["exported"]
    queue = by_key(outcomes.review_queue(routed, out).collect(), "document_id")
    assert queue["MINOR"]["kind"] == "warning" and queue["MINOR"]["reason"] == "PRICE_MINOR"
    assert queue["ZERO"]["kind"] == "invalid" and queue["ZERO"]["reason"] == "QTY_INVALID"
    silver = outcomes.silver_tables(out).collect()
    for r in silver:
        assert json.loads(r["order_json"])["righe"] is not None
        assert isinstance(json.loads(r["validation_json"]), dict)
    corrected = by_key([r for r in silver if r["table_name"] == "silver_correction"], "document_id")
    assert corrected["MAJOR5"]["status"] == "CORRECTED" and corrected["ZERO"]["status"] == "MANUAL"
    assert json.loads(corrected["MAJOR5"]["order_json"])["righe"][0]["prezzo_unitario"] == 10


@pytest.mark.parametrize("qty, price", [(8001234567, 10.0), (2, 12345678901)])
def test_very_large_numbers_do_not_fail_the_job(spark, qty, price):
    # Made up: a barcode read as a quantity or a price.
    raw = raw_answers(spark, [(1, "D1", order_answer(righe=[line(qty=qty, price=price)]))])
    orders, lines = validation.order_state(responses.routed_latest(raw))
    done = repair.validate_and_repair(orders, lines, customers(spark), products(spark))
    assert [r.document_id for r in done.summary.collect()] == ["D1"]
    assert done.final_lines.count() == 1


def test_numbers_of_any_size_are_numeric(spark):
    # Made up: a barcode read as a quantity, a very small quantity, and numbers beyond every decimal.
    righe = [line(qty=8001234567890, price=10.0, amount=80012345678900.0), line(qty="0.0000004", price=10.0, amount=0),
             line(qty="9" * 60, price=10.0), line(qty="-" + "9" * 60, price=10.0), line(qty="12e3", price=10.0)]
    raw = raw_answers(spark, [(1, "D1", order_answer(righe=righe))])
    _, lines = validation.order_state(responses.routed_latest(raw))
    from orderlake.sources.masters import unique_products
    facts = validation.line_facts(lines, unique_products(products(spark)))
    got = {(r["line_number"], r["issue"]) for r in validation.check_numbers(facts).collect()}
    assert got == {(3, "AMOUNT_MISMATCH"), (4, "QTY_INVALID"), (4, "AMOUNT_MISMATCH"), (5, "NUMBER_INVALID")}
