"""Gold operators and measures on hand-built rows (made up for the tests)."""

import json
from decimal import Decimal

from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators import analytics, warehouse
from orderlake.sources.masters import unique_customers, unique_products
from tests.helpers import by_key, customers, products, with_order


def _history(spark):
    headers = spark.createDataFrame([
        ("O1", "R1", "CLI-0000001", "2024-03-05"),
        ("O1", "R1b", "CLI-0000002", "2024-03-06"),      # later copy of the header wins
        ("O2", "R2", "CLI-9999999", "2024-07-01 10:00:00"),
        ("O3", None, None, "05/03/2024"),
    ], schemas.HEADER_SCHEMA)
    lines = spark.createDataFrame([
        ("L1", "O1", "FER-0000001", "bullone", Decimal("2"), Decimal("10.5000"), Decimal("21.00")),
        ("L1", "O1", "FER-0000001", "bullone", Decimal("2"), Decimal("10.5000"), Decimal("21.00")),
        ("L2", "O2", "ELE-0000003", "cavo", Decimal("10"), Decimal("1.1400"), Decimal("11.40")),
        ("L3", "O9", "fer-0000001 ", "orfana", Decimal("1"), Decimal("10.0000"), None),
        (None, "O3", "UTE-0000004", "pinza", Decimal("1"), Decimal("1.0000"), Decimal("1.00")),
    ], schemas.LINE_SCHEMA)
    return with_order(headers), lines


def test_enrich_history_laws(spark):
    headers, lines = _history(spark)
    cu, pu = unique_customers(customers(spark)), unique_products(products(spark))
    enriched = warehouse.enrich_history(lines, warehouse.unique_headers(headers), cu, pu)
    assert enriched.count() == lines.count()
    rows = enriched.collect()
    l1 = [r for r in rows if r["id_riga"] == "L1"][0]
    assert l1["riferimento_cliente"] == "R1b" and l1["customer_found"]
    drift = by_key([r for r in warehouse.price_drift(enriched).collect() if r["id_riga"]], "id_riga")
    assert drift["L1"]["drift_pct"] == 5.0
    assert drift["L2"]["drift_pct"] == -5.0
    assert drift["L3"]["drift_pct"] is None
    flags = by_key([r for r in warehouse.completeness_flag(enriched).collect() if r["id_riga"]], "id_riga")
    assert not flags["L1"]["dati_incompleti"]
    assert flags["L2"]["dati_incompleti"] and not flags["L2"]["customer_found"]
    assert flags["L3"]["dati_incompleti"]
    fact = by_key([r for r in warehouse.fact_from_history(enriched).collect() if r["Riga_ID"]], "Riga_ID")
    assert fact["L1"]["Data_ID"] == 20240306 and fact["L2"]["Data_ID"] == 20240701
    assert fact["L1"]["Stato_Validazione"] == "STORICO" and fact["L1"]["Versione"] == "Pre-Pipeline"


def _silver(spark):
    order = {"cliente_raw": "Alfa", "riferimento_cliente": "", "data_ordine": "2024-02-30", "fonte": "f.pdf",
             "righe": [{"codice": "FER-0000001", "descrizione_raw": "", "descrizione": "Bullone",
                        "quantita": "2", "prezzo_unitario": 10, "importo": 20}]}
    report = {"validation_status": "WARNING", "customer_validation": {"matched_customer_id": "CLI-0000001"}}
    sv = spark.createDataFrame([
        ("D1", "a.pdf", "WARNING", json.dumps(order), json.dumps(report)),
        ("D1", "a.pdf", "WARNING", json.dumps(order), json.dumps(report)),
        ("D2", "b.pdf", "VALID", '{"righe": null}', "{}"),
        ("D3", "c.pdf", "VALID", '{"righe": [] } extra', "{}"),
        ("D4", "d.pdf", "INVALID", json.dumps(order), "{}"),
        ("D5", "e.pdf", "VALID", json.dumps(order), "{}"),
    ], "document_id string, file_name string, validation_status string, order_json string, validation_json string")
    corrected = dict(order, riferimento_cliente="PO-9")
    sc = spark.createDataFrame([
        ("D5", "e2.pdf", "CORRECTED", json.dumps(corrected), json.dumps({"validation_status": "VALID"})),
        ("D4", "d.pdf", "MANUAL", json.dumps(order), "{}"),
    ], "document_id string, file_name string, correction_status string, corrected_order_json string, "
       "validation_json string")
    return sv, sc


def test_accepted_rejects_and_document_fact(spark):
    sv, sc = _silver(spark)
    acc = warehouse.accepted_orders(sv, sc)
    got = by_key(acc.collect(), "document_id")
    assert set(got) == {"D1", "D2", "D3", "D5"}
    assert got["D5"]["source"] == "correction" and got["D5"]["file_name"] == "e2.pdf"
    rejects = by_key(warehouse.fact_rejects(acc).collect(), "document_id")
    assert rejects["D2"]["reason"] == "no_lines" and rejects["D3"]["reason"] == "bad_json"
    assert rejects["D2"]["source"] == "silver_validation"
    cu, pu = unique_customers(customers(spark)), unique_products(products(spark))
    fact = by_key(warehouse.fact_from_documents(acc, cu, pu).collect(), "Riga_ID")
    assert set(fact) == {"D1-0", "D5-0"}
    d1 = fact["D1-0"]
    assert d1["Numero_Ordine"] == "AUTO-D1" and d1["Data_ID"] is None and d1["Quantita"] == 2.0
    assert d1["Descrizione_Riga"] == "Bullone" and d1["Stato_Validazione"] == "WARNING"
    assert d1["Cliente_ID"] == "CLI-0000001" and not d1["Dati_Incompleti"]
    d5 = fact["D5-0"]
    assert d5["Numero_Ordine"] == "PO-9" and d5["Stato_Validazione"] == "VALID" and d5["Dati_Incompleti"]
    assert d1["Data_Elaborazione"] == "2025-01-15 12:00:00"


def _fact_rows(spark, rows):
    names = schemas.FACT_NAMES
    base = {n: None for n in names}
    full = []
    for r in rows:
        row = dict(base, **r)
        full.append(tuple(row[n] for n in names))
    schema = ", ".join(f"{n} {t}" for n, t in schemas.FACT_COLUMNS)
    return spark.createDataFrame(full, schema)


def test_fact_orders_priority_and_measures(spark):
    docs = _fact_rows(spark, [
        dict(Riga_ID="X", Importo_Riga=10.0, Origine_Dati="Pipeline Agentica", Cliente_ID="C1",
             Numero_Ordine="N1", Codice_Articolo="FER-0000001", Data_ID=20240305),
    ])
    hist = _fact_rows(spark, [
        dict(Riga_ID="X", Importo_Riga=99.0, Origine_Dati="Storico"),
        dict(Riga_ID="Y", Importo_Riga=5.0, Origine_Dati="Storico", Cliente_ID="C2", Numero_Ordine="N2",
             Data_ID=20230310, Codice_Articolo="ZZZ"),
        dict(Riga_ID="Y", Importo_Riga=7.0, Origine_Dati="Storico", Cliente_ID="C2", Numero_Ordine="N2",
             Data_ID=20230310, Codice_Articolo="ZZZ"),
        dict(Riga_ID=None, Importo_Riga=1.0, Origine_Dati="Storico"),
        dict(Riga_ID=None, Importo_Riga=1.0, Origine_Dati="Storico"),
        dict(Riga_ID="Z", Importo_Riga=None, Origine_Dati="Storico", Cliente_ID="C1", Data_ID=20240701),
    ])
    fact = warehouse.fact_orders(docs, hist)
    rows = fact.collect()
    assert len(rows) == 4
    keyed = by_key([r for r in rows if r["Riga_ID"]], "Riga_ID")
    assert keyed["X"]["Importo_Riga"] == 10.0 and keyed["Y"]["Importo_Riga"] == 7.0
    pu = unique_products(products(spark))
    dim_p = warehouse.dim_products(pu)
    dim_d = warehouse.dim_dates(fact)
    dates = by_key(dim_d.collect(), "Data_ID")
    assert dates[20240305]["Mese"] == "March" and dates[20240305]["NomeGiorno"] == "Tuesday"
    assert dates[20240305]["Trimestre"] == "Q1" and dates[20240305]["AnnoMese"] == "2024-03"
    total = sum(r["Importo_Riga"] or 0 for r in rows)
    cats = analytics.revenue_by_category(fact, dim_p).collect()
    assert abs(sum(r["revenue"] for r in cats) - total) < 1e-9
    assert abs(sum(r["share"] for r in cats) - 1) < 1e-9
    kpi = analytics.kpi_summary(fact).first()
    assert kpi["orders"] == 4 and kpi["customers"] == 2 and kpi["revenue"] == total
    top = analytics.customer_concentration(fact, warehouse.dim_customers(unique_customers(customers(spark))), 1)
    assert [(r["position"], r["Cliente_ID"]) for r in top.collect()] == [(1, "C1")]
    season = by_key(analytics.seasonality(fact).collect(), "NumeroMese")
    assert season[3]["years"] == 2 and season[3]["rank"] == 1
    monthly = by_key(analytics.monthly_revenue(fact).collect(), "AnnoMese")
    assert monthly[None]["lines"] == 1 and monthly["2024-07"]["revenue"] == 0.0
    slices = analytics.star_slice(fact, dim_p).collect()
    assert abs(sum(r["revenue"] or 0 for r in slices) - total) < 1e-9
    counts = warehouse.quality_counts(fact, warehouse.dim_customers(unique_customers(customers(spark))),
                                      dim_p, dim_d).first()
    assert counts["fact_rows"] == 4 and counts["history_lines"] == 3 and counts["dim_date_rows"] == 3


def test_unique_masters_last_row_wins(spark):
    rows = [
        ("CLI-1", "Primo", None, None, "00001", None, None, None, "0100"),
        ("CLI-1", "Secondo", None, None, "00002", None, None, None, "0200"),
        ("CLI-2", "Altro", None, None, None, None, None, None, None),
    ]
    cu = by_key(unique_customers(customers(spark, rows)).collect(), "id")
    assert cu["CLI-1"]["ragione_sociale"] == "Secondo" and cu["CLI-1"]["n_rows"] == 2
    assert cu["CLI-1"]["cap"] == "00002"
    dims = warehouse.dim_customers(unique_customers(customers(spark, rows))).where(F.col("Cliente_ID") == "CLI-1")
    assert dims.first()["Telefono"] == "0200"


def test_only_lines_with_shared_ids_are_compared(spark, monkeypatch):
    """Lines whose id no other row has skip the merge; the fact is the same as from merging all rows."""
    headers, lines = _history(spark)
    more = [("D1-0", "O2", "ELE-0000003", "cavo", Decimal("1"), Decimal("1.2000"), Decimal("1.20")),
            (None, "O3", "UTE-0000004", "pinza", Decimal("1"), Decimal("1.0000"), Decimal("1.00")),
            (None, "O1", None, None, None, None, None)]
    lines = lines.unionByName(spark.createDataFrame(more, schemas.LINE_SCHEMA))
    masters = unique_customers(customers(spark)), unique_products(products(spark))
    unique = warehouse.unique_headers(headers)
    docs = warehouse.fact_from_documents(warehouse.accepted_orders(*_silver(spark)), *masters)
    every = warehouse.fact_from_history(warehouse.enrich_history(lines, unique, *masters))
    expected = sorted(map(repr, warehouse.fact_orders(docs, every).collect()))
    merge, compared = warehouse.fact_orders, []

    def recorded(doc_fact, history_fact):
        compared.extend(r["Riga_ID"] for r in history_fact.collect())
        return merge(doc_fact, history_fact)

    monkeypatch.setattr(warehouse, "fact_orders", recorded)
    assert sorted(map(repr, warehouse.fact_of_lines(docs, lines, unique, *masters).collect())) == expected
    assert sorted(compared, key=str) == ["D1-0", "L1", "L1", None, None, None]
