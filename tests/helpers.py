"""Small input builders shared by the tests."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import functions as F

from orderlake import schemas

TS = datetime(2026, 1, 1, 8, 0, 0)


def raw_answers(spark, rows):
    """rows: (response_id, document_id, raw_text) -> raw_extractions rows."""
    data = [(rid, doc, f"{doc.lower()}.pdf", TS, text) for rid, doc, text in rows]
    return spark.createDataFrame(data, schemas.RAW_EXTRACTION_SCHEMA)


def order_answer(**fields) -> str:
    base = {"tipo": "ordine", "confidenza": 0.95, "cliente_raw": "Alfa Forniture S.r.l.",
            "riferimento_cliente": "PO-1", "data_ordine": "2026-01-05", "righe": [], "totale": 0,
            "note": None}
    base.update(fields)
    return json.dumps(base)


def line(code="FER-0000001", qty=2, price=10.0, amount=20.0, unit="pz", desc="bullone m8"):
    return {"descrizione_raw": desc, "codice": code, "descrizione": desc.title(), "quantita": qty,
            "unita": unit, "prezzo_unitario": price, "importo": amount}


def customers(spark, rows=None):
    rows = rows or [
        ("CLI-0000001", "Alfa Forniture S.r.l.", "IT00000000001", "Via 1", "00100", "Roma", "RM",
         "a@example.com", "0612345678"),
        ("CLI-0000002", "Beta Costruzioni SPA", "IT00000000002", "Via 2", "20100", "Milano", "MI",
         "b@example.com", None),
        ("CLI-0000003", "Officine Gamma 2000 snc", None, None, "04011", "Latina", "LT", None, "0773000000"),
    ]
    df = spark.createDataFrame(rows, schemas.CUSTOMER_SCHEMA)
    return with_order(df)


def products(spark, rows=None):
    rows = rows or [
        ("FER-0000001", "Bullone M8 zincato", "Ferramenta", "pz", "10.0000"),
        ("FER-0000002", "Rondella M8 inox", "Ferramenta", "conf", "5.0000"),
        ("ELE-0000003", "Cavo elettrico 2.5mm", "Componenti Elettrici", "mt", "1.2000"),
        ("UTE-0000004", "Pinza isolata rossa", None, "pz", "0.0000"),
    ]
    df = spark.createDataFrame(rows, "codice string, descrizione string, categoria string, "
                                     "unita_misura string, prezzo_listino string")
    df = df.withColumn("prezzo_listino", F.col("prezzo_listino").cast("decimal(14,4)"))
    return with_order(df)


def with_order(df):
    """Stored order of hand-built rows: their position in the list."""
    return df.withColumn("_stored_order", F.struct(F.lit("t").alias("file"),
                                                    F.monotonically_increasing_id().alias("row")))


def by_key(rows, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in rows}
