"""Demand forecast, extraction audit, document context and the model repair loop against hand-worked or plain results."""

import json
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orderlake.operators import audit, context, forecast, modelrepair, responses
from orderlake.plans import documents, gold, intake
from tests.helpers import customers, line, order_answer, products, raw_answers


def unique(df, key):
    return df.drop("_stored_order").dropDuplicates([key])


# ---------------------------------------------------------------- forecast

def test_forecast_follows_level_and_season(spark):
    rows = [("FER-0000001", 20240100 + d, 10.0) for d in (3, 9)] + [("FER-0000001", 20240210, 40.0),
            ("FER-0000002", 20240211, None), ("GONE", 20240105, 0.0), ("FER-0000001", 20250105, 9999.0)]
    fact = spark.createDataFrame(rows, "Codice_Articolo string, Data_ID int, Quantita double").withColumn(
        "Origine_Dati", F.lit("Storico"))
    got = {(r[0], r[1]): r[2] for r in forecast.demand_forecast(fact, unique(products(spark), "codice")).collect()}
    assert {c for c, _ in got} == {"FER-0000001", "FER-0000002"} and len(got) == 24
    # 60 pieces in 2 months; January sells 20 and February 40 of an average month's 30.
    assert got["FER-0000001", "2025-01"] == pytest.approx(20)
    assert got["FER-0000001", "2025-02"] == pytest.approx(40)
    assert got["FER-0000001", "2025-12"] == pytest.approx(30)
    assert got["FER-0000002", "2025-05"] == 0


def test_forecast_beats_the_flat_one(spark, data_root):
    folder = f"{data_root}/sf0.01"
    actual = defaultdict(float)
    for r in gold.fact(spark, folder).where("Origine_Dati = 'Storico' and Data_ID is not null").select(
            "Codice_Articolo", "Data_ID", "Quantita").collect():
        actual[r[0], f"{r[1] // 10000}-{r[1] // 100 % 100:02d}"] += r[2] or 0
    past = {k: v for k, v in actual.items() if k[1] <= "2024-12"}
    months = len({m for _, m in past})
    total = defaultdict(float)
    for (code, _), quantity in past.items():
        total[code] += quantity
    error = flat = 0
    for code, month, expected in gold.demand_forecast(spark, folder).collect():
        error += abs(actual[code, month] - expected)
        flat += abs(actual[code, month] - total[code] / months)
    assert error <= 0.9 * flat


# ---------------------------------------------------------------- audit

def test_audit_finds_lost_and_misread_lines(spark):
    text = "\n".join(["Codice | Descrizione | Q.tà | UM", "FER-0000001 | Bullone | 2.0 | pz\r",
                      "FER-0000002 | Rondella | 7 | conf", "ELE-0000003 | Cavo | 3 | mt", "FER-0000001|x|5|pz",
                      "FER-0000001 | x | 5", "FER-0000001 | x | -5 | pz", "NONE | x | 5 | pz"])
    docs = spark.createDataFrame([("D1", text), ("D1", text), ("D2", text), ("D3", None)],
                                 "document_id string, body_text string")
    answer = order_answer(righe=[line(" FER-0000001 ", "2"), line("FER-0000002", 8), line("FER-0000002", "many")])
    routed = responses.routed_latest(raw_answers(spark, [(1, "D1", answer), (2, "D3", answer),
                                                         (3, "D2", order_answer(tipo="info"))]))
    got = audit.extraction_audit(routed, docs, unique(products(spark), "codice")).orderBy("riga_testo").collect()
    assert [tuple(r) for r in got] == [
        ("D1", 1, "FER-0000001", 2.0, "CONFIRMED"), ("D1", 2, "FER-0000002", 7.0, "QUANTITY_DIFFERS"),
        ("D1", 3, "ELE-0000003", 3.0, "LINE_MISSING"), ("D1", 4, "FER-0000001", 5.0, "QUANTITY_DIFFERS")]


# ---------------------------------------------------------------- context

def tokens(text):
    return set(re.findall(r"[^\W_]+", (text or "").lower()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_context_equals_brute_force(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    goods = gold.products_unique(spark, folder).collect()
    people = [(r["id"], (r["partita_iva"] or "").lower(), r["norm"] or "") for r in gold.customers_unique(
        spark, folder).withColumn("norm", context.normalise_name(F.col("ragione_sociale"))).collect()]
    docs = {r[0]: r[1] for r in documents.inbound(spark, folder).select("document_id", "body_text").collect()}
    norms = {r[0]: r[1] for r in documents.inbound(spark, folder).select(F.explode(F.split("body_text", "\n")).alias(
        "line")).distinct().select("line", context.normalise_name(F.col("line"))).collect()}
    want = set()
    for doc, text in docs.items():
        lines = (text or "").split("\n")
        pieces = set(re.split(r"[\s|]+", (text or "").lower(), flags=re.ASCII)) - {""}
        want |= {(doc, "catalogo", p["codice"]) for p in goods if p["codice"] and p["codice"].lower() in pieces}
        for text_line in lines:
            have, scored = tokens(text_line), []
            for p in goods:
                words = tokens(p["descrizione"])
                shared = len(words & have)
                if p["codice"] and shared and 2 * shared >= len(words):
                    scored.append((-shared, len(words), p["codice"]))
            want |= {(doc, "catalogo", code) for _, _, code in sorted(scored)[:5]}
        found = []
        for key, vat, norm in people:
            by_vat = vat != "" and vat in pieces
            if key and (by_vat or norm and any(f" {norm} " in f" {norms.get(x, '')} " for x in lines)):
                found.append((not by_vat, -len(norm), key))
        want |= {(doc, "clienti", key) for _, _, key in sorted(found)[:10]}
    rows = documents.document_context(spark, folder).collect()
    assert len(rows) == len(want) and {tuple(r[:3]) for r in rows} == want


def test_long_lines_and_descriptions_find_their_best_products(spark):
    words = "aa bb cc dd ee ff gg hh ii jj kk ll".split()
    texts = [" ".join(words[i:i + n]) for n in (1, 2, 4, 9, 10, 12) for i in range(0, 12, 2)]
    catalog = products(spark).limit(0).unionByName(spark.createDataFrame(
        [(f"P-{i:03}", text) for i, text in enumerate(texts * 2)], "codice string, descrizione string"), True)
    docs = spark.createDataFrame([(f"D{i:02}", f"{text} zz") for i, text in enumerate(texts)],
                                 "document_id string, body_text string")
    want = set()
    for i, text in enumerate(texts):
        known = [(-len(set(t.split()) & set(text.split())), len(t.split()), f"P-{j:03}") for j, t in enumerate(texts * 2)]
        want |= {(f"D{i:02}", code) for _, _, code in sorted(x for x in known if x[0] and -2 * x[0] >= x[1])[:5]}
    rows = context.document_context(docs, unique(customers(spark), "id"), catalog).collect()
    assert {(r["document_id"], r["chiave"]) for r in rows} == want and len(rows) == len(want)


def test_products_with_the_same_words_are_not_all_compared(spark):
    catalog = spark.createDataFrame([(f"P-{i:03}", ["steel", "screw", f"m{i}"]) for i in range(300)],
                                    "codice string, _words array<string>")
    line = spark.createDataFrame([("screw steel", ["screw", "steel"])], "_key string, _text array<string>")
    found = context._by_groups(line, catalog.withColumn("_words", F.array_sort("_words")), 5)
    assert found.selectExpr("sum(size(_found))").first()[0] == 5


def test_context_reaches_the_extraction_function(spark):
    docs = spark.createDataFrame([("D1", "fer-0000002 | 3\nDa: ALFA forniture"), ("D2", "")],
                                 "document_id string, body_text string")
    rows = context.document_context(docs, unique(customers(spark), "id"), unique(products(spark), "codice"))
    got = {r[0]: r[1] for r in context.add_context(docs.select("document_id"), rows).collect()}
    assert got == {"D2": "", "D1": "FER-0000002 | Rondella M8 inox | Ferramenta | conf | 5.0000\n"
                                   "CLI-0000001 | Alfa Forniture S.r.l. | IT00000000001 | Roma | a@example.com"}


# ---------------------------------------------------------------- model repair

def test_models_repair_orders(spark):
    # The functions stand in for models; their answers are made up for the test.
    def validator(doc, attempt, order):
        if doc == "unread":
            return "x" * 400
        if doc == "fails":
            raise ValueError("no connection")
        return json.dumps({"validation_status": "VALID" if json.loads(order)["n"] >= 2 else "INVALID"})

    def corrector(doc, attempt, order, report):
        assert json.loads(report)["validation_status"] == "INVALID"
        if doc == "stuck":
            return "sorry"
        return "```json" + json.dumps({"correggibile": True, "ordine_corretto": {
            "n": json.loads(order)["n"] + 1, "righe": [{"importo": "1.5"}, {"importo": 2}, {"importo": "?"}]}}) + "```"

    rows = [("good", 2), ("once", 1), ("twice", 0), ("never", -5), ("stuck", 0), ("unread", 5), ("fails", 5)]
    orders = spark.createDataFrame([(d, json.dumps({"n": n})) for d, n in rows], "document_id string, order_json string")
    result = modelrepair.repair_with_models(orders, validator, corrector)
    got = {r[0]: tuple(r[1:]) for r in result.summary.withColumn(
        "order_json", modelrepair.order_total(F.col("order_json"))).collect()}
    assert got == {"good": ("VALID", 1, 0, None, 0.0), "once": ("VALID", 2, 1, True, 3.5),
                   "twice": ("VALID", 3, 2, True, 3.5), "never": ("INVALID", 3, 2, True, 3.5),
                   "stuck": ("INVALID", 1, 1, False, 0.0), "unread": ("INVALID", 3, 2, True, 3.5),
                   "fails": ("INVALID", 3, 2, True, 3.5)}
    attempts = result.attempts.where("document_id = 'unread' and passo = 'validazione'").collect()
    assert [(r["leggibile"], r["estratto"]) for r in attempts] == [(False, "x" * 300)] * 3
    assert result.attempts.count() == sum(v + c for _, v, c, _, _ in got.values())


def test_routed_orders_can_be_sent_as_json(spark, data_root):
    orders = intake.routed(spark, f"{data_root}/sf0.001").where("route = 'ordine'")
    assert all(isinstance(json.loads(r[0]), dict) for r in orders.select(F.to_json("_obj")).collect())
