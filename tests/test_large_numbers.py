"""Numbers far beyond any real order: checked like others, and harmless to the jobs. All made up."""

from orderlake.operators import outbox, responses, validation
from orderlake.operators.matching import answer_lines, match_products
from orderlake.operators.repair import validate_and_repair
from tests.helpers import customers, line, order_answer, products, raw_answers

HUGE = 10 ** 16
LINES = {
    "price": line(price=HUGE, amount=2 * HUGE),
    "right": line(qty=HUGE, amount=10 * HUGE),
    "wrong": line(qty=HUGE, amount=20.0),
    "close": line(qty=HUGE, amount=10 * HUGE + 1),
    "beyond": line(qty=str(10 ** 50), amount=str(10 ** 51)),
    "far": line(qty=10 ** 50, amount=10 ** 40),
    "text": line(qty="2\n"),
    "list": line(price="10", qty="2", amount="20.00"),
}


def _issues(facts):
    return {r["document_id"]: list(r["_codes"]) for r in facts.select("document_id", "_codes").collect()}


def test_large_numbers_are_checked(spark):
    raw = raw_answers(spark, [(i, d, order_answer(righe=[x])) for i, (d, x) in enumerate(LINES.items())])
    pu, cu = products(spark).drop("_stored_order"), customers(spark).drop("_stored_order")
    orders, lines = validation.order_state(responses.routed_latest(raw))
    assert _issues(validation.line_facts(lines, pu)) == {
        "price": ["PRICE_MAJOR"], "right": [], "wrong": ["AMOUNT_MISMATCH"], "close": ["AMOUNT_MISMATCH"],
        "beyond": [], "far": ["AMOUNT_MISMATCH"], "text": ["NUMBER_INVALID"], "list": []}
    final = {r["document_id"]: r["final_status"] for r in validate_and_repair(orders, lines, cu, pu).summary.collect()}
    assert final == {"price": "VALID", "right": "VALID", "wrong": "INVALID", "close": "INVALID", "beyond": "VALID",
                     "far": "INVALID", "text": "INVALID", "list": "VALID"}


def test_equal_large_quantities_are_duplicates(spark):
    rows = [line(qty=HUGE, amount=10 * HUGE), line(qty=str(HUGE), amount=10 * HUGE), line(qty=HUGE + 1, amount=10 * HUGE + 10)]
    orders, lines = validation.order_state(responses.routed_latest(raw_answers(spark, [(1, "D", order_answer(righe=rows))])))
    facts = validation.line_facts(lines, products(spark).drop("_stored_order")).collect()
    assert {r["line_number"]: list(r["_codes"]) for r in facts} == {1: [], 2: ["LINE_DUPLICATE"], 3: []}


def test_large_quotes_fail_no_job(spark):
    many = line(code="FER-9", qty=900_000_000)
    raw = raw_answers(spark, [(1, "Q1", order_answer(tipo="quotazione", totale=12345678901234567, righe=[many])),
                              (2, "Q2", order_answer(tipo="quotazione", totale="12.345", righe=[line()])),
                              (3, "Q3", order_answer(tipo="quotazione", totale="1,5", righe=[]))])
    routed = responses.routed_latest(raw)
    pu = products(spark, [("FER-9", "Pressa", "F", "pz", "999999999.0000"), ("FER-0000001", "Vite", "F", "pz", "10")]).drop(
        "_stored_order")
    receipts = spark.createDataFrame([], "receipt_id long, document_id string, esito string")
    assert {r["document_id"]: str(r["totale"]) for r in outbox.delivery_outcomes(routed, receipts).collect()} == {
        "Q1": "None", "Q2": "12.35", "Q3": "None"}
    lines = answer_lines(routed)
    priced = outbox.price_lines(match_products(lines, pu), lines, routed, pu)
    got = {r["document_id"]: (r["n_rows"], r["totale_text"]) for r in outbox.quote_outbox(routed, priced).collect()}
    assert got == {"Q1": (1, "€0.00"), "Q2": (1, "€20.00"), "Q3": (0, "€0.00")}
