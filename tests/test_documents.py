"""Text intake and the request-type model.

The held-out accuracy check uses the test tables; the hand-built documents
are made up for the tests.
"""

from pyspark.sql import functions as F

from orderlake.operators import responses, textintake, typemodel
from orderlake.plans import documents
from orderlake.plans.intake import raw_answers
from orderlake.sources.tables import read_table
from tests.helpers import TS, by_key


def _docs(spark, rows):
    data = [(d, f"{d}.pdf", "a@example.com", TS, 1, t) for d, t in rows]
    return spark.createDataFrame(
        data, "document_id string, file_name string, sender string, received_at timestamp, n_pages int, "
              "body_text string")


def test_classify_and_extract(spark):
    docs = _docs(spark, [
        ("D1", "Vi trasmettiamo il nostro ordine d'acquisto.\nDa: Alfa S.r.l.\nRif. ordine: PO-7\n"
               "Data: 05/03/2026\nCodice | Descrizione | Q.tà | UM\nFER-1 | Bullone M8 | 12,5 | pz\n"
               " | Rondella | 3 | conf\nNote: FER-1 x 12\nCordiali saluti"),
        ("D2", "Vi chiediamo cortesemente un preventivo per i seguenti articoli.\nDa: Beta\n"
               "Codice | Descrizione | Q.tà | UM\nELE-2 | Cavo | 10 | mt"),
        ("D3", "scansione illeggibile\n#@!$"),
        ("D4", ""),
    ])
    cls = by_key(textintake.classify_documents(docs, textintake.keyword_table(spark)).collect(), "document_id")
    assert cls["D1"]["tipo"] == "ordine" and cls["D2"]["tipo"] == "quotazione"
    assert cls["D3"]["tipo"] == "umano" and cls["D4"]["tipo"] == "umano" and cls["D4"]["confidenza"] == 0.0
    fields = by_key(textintake.extract_order_fields(docs).collect(), "document_id")
    d1 = fields["D1"]
    assert d1["cliente_raw"] == "Alfa S.r.l." and d1["riferimento_cliente"] == "PO-7"
    assert d1["data_ordine"] == "2026-03-05" and d1["note"] == "FER-1 x 12"
    assert [(r["codice"], str(r["quantita"]), r["unita"]) for r in d1["righe"]] == [
        ("FER-1", "12.500", "pz"), (None, "3.000", "conf")]
    assert fields["D3"]["righe"] == []


def test_type_model_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    pred = documents.document_type_model(spark, folder)
    labels = typemodel.answer_labels(responses.parse_answers(responses.latest_answers(raw_answers(spark, folder))))
    scored = pred.where(F.col("held_out")).join(labels, "document_id")
    n = scored.count()
    hits = scored.where(F.col("predicted_tipo") == F.col("label")).count()
    assert n > 0 and hits / n >= 0.9
    assert pred.count() == read_table(spark, folder, "inbound_documents").select("document_id").distinct().count()


def test_empty_label_does_not_take_the_next_line(spark):
    # Made-up document text with an empty sender line.
    rows = [("D1", "d.pdf", "Da:\nRif. ordine: PO-7\n")]
    row = textintake.extract_order_fields(spark.createDataFrame(rows, "document_id string, file_name string, body_text string")).first()
    assert "PO-7" not in str(row["cliente_raw"])


def test_stated_confidence_is_the_share_of_right_labels(spark, data_root):
    """Learned from documents whose id doesn't end in an even digit, and measured on the others."""
    folder = f"{data_root}/sf0.01"
    docs, keywords = documents.inbound(spark, folder), textintake.keyword_table(spark)
    known = documents.past_types(spark, folder)
    even = F.col("document_id").rlike("[02468]$")
    learned = textintake.calibrate(textintake.classify_documents(docs, keywords), known.where(~even))
    judged = textintake.classify_documents(docs, keywords, learned).join(known, "document_id").where(even).select(
        "confidenza", (F.col("tipo") == F.col("label")).cast("int").alias("right")).collect()
    assert len(judged) > 100
    for low, high in ((0, 0.8), (0.8, 1.01), (0, 1.01)):
        group = [r for r in judged if low <= r["confidenza"] < high]
        if len(group) > 30:
            assert abs(sum(r["confidenza"] for r in group) - sum(r["right"] for r in group)) / len(group) < 0.08
    surely = [r for r in judged if r["right"]]
    assert sum(r["confidenza"] >= 0.8 for r in surely) / len(surely) > 0.9  # few right labels go to people
    assert textintake.calibrate(textintake.classify_documents(docs, keywords), known.limit(0)) is None
