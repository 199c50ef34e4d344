"""Answer cleaning, strict parsing, gate and routing on hand-built answers.

All answers here are made up for the tests.
"""

from pyspark.sql import functions as F

from orderlake.operators import responses
from tests.helpers import by_key, order_answer, raw_answers


def test_clean_text_fences(spark):
    texts = [
        "```json\n{\"a\": 1}\n```",
        "```\n{\"a\": 1}\n```",
        "  ```JSON\n{\"a\": 1}",
        "\t{\"a\": 1}\r\n",
        "```json {\"a\": 1}",
        "",
        "```",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = [r[0] for r in df.select(responses.clean_text(F.col("t"))).collect()]
    assert out == ['{"a": 1}', '{"a": 1}', 'JSON\n{"a": 1}', '{"a": 1}', '{"a": 1}', "", ""]


def test_clean_is_idempotent_without_fence(spark):
    df = spark.createDataFrame([("  {\"x\": 2} \n",)], "t string")
    once = df.select(responses.clean_text(F.col("t")).alias("t"))
    twice = once.select(responses.clean_text(F.col("t")).alias("t"))
    assert once.collect() == twice.collect()


def test_strict_parsing_and_fallback(spark):
    good = order_answer(confidenza="0.85", righe=[{"codice": "X"}])
    rows = [
        (1, "D1", good),
        (2, "D2", '{"tipo": "info"} trailing prose'),
        (3, "D3", "{'tipo': 'info'}"),
        (4, "D4", '[{"tipo": "info"}]'),
        (5, "D5", '{"tipo": "ordine", "righe": ['),
        (6, "D6", ""),
        (7, "D7", '{"tipo": "info", "confidenza": "0,8"}'),
        (8, "D8", '{"tipo": "info"}]'),
        (9, "D9", "x" * 400),
    ]
    parsed = by_key(responses.parse_responses(raw_answers(spark, rows)).collect(), "document_id")
    assert parsed["D1"]["parse_ok"] and parsed["D1"]["confidenza"] == 0.85 and parsed["D1"]["n_righe"] == 1
    for bad in ("D2", "D3", "D4", "D5", "D6", "D8", "D9"):
        r = parsed[bad]
        assert not r["parse_ok"] and r["tipo"] == "umano" and r["confidenza"] == 0.0, bad
        assert r["motivo"].startswith("Errore parsing JSON. Risposta raw: ")
    assert len(parsed["D9"]["motivo"]) == len("Errore parsing JSON. Risposta raw: ") + 300
    assert parsed["D7"]["parse_ok"] and parsed["D7"]["confidenza"] is None
    assert parsed["D1"]["fonte"] == "d1.pdf"


def test_gate_boundaries_and_routes(spark):
    rows = [
        (1, "A", order_answer(confidenza=0.79)),
        (2, "B", order_answer(confidenza=0.80)),
        (3, "C", order_answer(confidenza=0.81)),
        (4, "D", order_answer(tipo="Ordine")),
        (5, "E", '{"tipo": "umano", "confidenza": 0.1}'),
        (6, "F", '{"tipo": "umano", "confidenza": 0.9, "motivo": "illeggibile"}'),
        (7, "G", "not json"),
        (8, "H", order_answer(confidenza=None)),
        (9, "I", '{"confidenza": 0.95}'),
    ]
    routed = by_key(responses.routed_latest(raw_answers(spark, rows)).collect(), "document_id")
    assert routed["A"]["route"] == "umano" and routed["A"]["route_motivo"] == "confidenza sotto soglia"
    assert routed["B"]["route"] == "ordine" and not routed["B"]["gated"]
    assert routed["C"]["route"] == "ordine"
    assert routed["D"]["route"] == "altro" and routed["D"]["route_motivo"] is None
    assert routed["E"]["route"] == "umano" and routed["E"]["route_motivo"] == "non specificato"
    assert routed["F"]["route_motivo"] == "illeggibile"
    assert routed["G"]["route"] == "umano" and routed["G"]["route_motivo"].startswith("Errore parsing JSON")
    assert routed["H"]["route"] == "umano" and routed["H"]["gated"]
    assert routed["I"]["route"] == "altro" and not routed["I"]["gated"]


def test_latest_answer_wins_and_copies_count_once(spark):
    rows = [
        (10, "A", order_answer(cliente_raw="old")),
        (12, "A", order_answer(cliente_raw="new")),
        (12, "A", order_answer(cliente_raw="new")),
        (11, "A", order_answer(cliente_raw="middle")),
    ]
    raw = raw_answers(spark, rows)
    latest = responses.routed_latest(raw).collect()
    assert len(latest) == 1 and latest[0]["cliente_raw"] == "new" and latest[0]["response_id"] == 12
    assert responses.parse_responses(raw).count() == 3


def test_latest_parsing_answer_skips_broken_later_answers(spark):
    rows = [
        (1, "A", order_answer(righe=[{"codice": "X1"}])),
        (2, "A", '{"tipo": "ordine", "righe": ['),
        (3, "B", order_answer(righe=[{"codice": "Y1"}, {"codice": "Y2"}])),
    ]
    latest = by_key(responses.latest_parsing_answers(raw_answers(spark, rows)).collect(), "document_id")
    assert latest["A"]["response_id"] == 1 and latest["A"]["n_righe"] == 1
    assert latest["B"]["response_id"] == 3 and latest["B"]["n_righe"] == 2
    routed = by_key(responses.routed_latest(raw_answers(spark, rows)).collect(), "document_id")
    assert routed["A"]["route"] == "umano"
