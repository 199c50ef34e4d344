"""History fact rows against a plain pandas version of the rules, on whole tables."""

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from orderlake.plans import gold


def _last_by(df, key):
    return df.drop_duplicates(subset=[key], keep="last").set_index(key)


def _date_id(text):
    if not isinstance(text, str):
        return None
    head = text[:10]
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", head):
        return None
    try:
        d = dt.date(int(head[:4]), int(head[5:7]), int(head[8:10]))
    except ValueError:
        return None
    return d.year * 10000 + d.month * 100 + d.day


def _drift(price, listed):
    if price is None or listed is None or pd.isna(price) or pd.isna(listed) or listed == 0:
        return None
    pct = (Decimal(price) - Decimal(listed)) * 100 / Decimal(listed)
    return float(pct.quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))


def _f(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else float(v)


def _s(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_fact_matches_pandas(spark, data_root, scale):
    folder = f"{data_root}/{scale}"

    def read(table):
        return pd.read_parquet(f"{folder}/{table}.parquet")

    customers = set(read("customer_master")["id"])
    products = _last_by(read("product_catalog"), "codice")
    headers = _last_by(read("order_headers"), "id_ordine")
    expected = []
    for row in read("order_lines").itertuples(index=False):
        h = headers.loc[row.id_ordine] if row.id_ordine in headers.index else None
        code = _s(row.codice_articolo)
        p = products.loc[code] if code is not None and code in products.index else None
        cust = _s(h["id_cliente"]) if h is not None else None
        date = _s(h["data_ordine"]) if h is not None else None
        category_found = p is not None and _s(p["categoria"]) is not None
        expected.append((
            _s(row.id_riga), _s(h["riferimento_cliente"]) if h is not None else None, date, _date_id(date),
            cust, code, _s(row.descrizione_articolo), _f(row.quantita), _f(row.prezzo_unitario),
            _f(row.importo_riga), not (cust in customers and category_found),
            _drift(row.prezzo_unitario, p["prezzo_listino"] if p is not None else None),
        ))
    got = [
        (r["Riga_ID"], r["Numero_Ordine"], r["Data_Ordine"], r["Data_ID"], r["Cliente_ID"], r["Codice_Articolo"],
         r["Descrizione_Riga"], r["Quantita"], r["Prezzo_Unitario"], r["Importo_Riga"], r["Dati_Incompleti"],
         r["Scostamento_Prezzo_Pct"])
        for r in gold.fact_from_history(spark, folder).collect()
    ]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def _strict(text):
    if not isinstance(text, str):
        return None
    try:
        obj = json.loads(text, parse_constant=_reject)
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def _reject(name):
    raise ValueError(name)


def _num(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v):
        return float(v)
    return None


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_document_fact_matches_python(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    sv = pd.read_parquet(f"{folder}/silver_validation.parquet")
    sc = pd.read_parquet(f"{folder}/silver_correction.parquet")
    cands = {}
    for r in sv.itertuples(index=False):
        if r.validation_status in ("VALID", "WARNING"):
            key = (1, _s(r.order_json) or "", _s(r.validation_json) or "", r.file_name or "")
            cands.setdefault(r.document_id, []).append((key, r.file_name, r.order_json, r.validation_json))
    for r in sc.itertuples(index=False):
        if r.correction_status == "CORRECTED":
            key = (2, _s(r.corrected_order_json) or "", _s(r.validation_json) or "", r.file_name or "")
            cands.setdefault(r.document_id, []).append((key, r.file_name, r.corrected_order_json,
                                                        r.validation_json))
    customers = set(pd.read_parquet(f"{folder}/customer_master.parquet")["id"])
    products = _last_by(pd.read_parquet(f"{folder}/product_catalog.parquet"), "codice")
    expected = []
    for doc, rows in cands.items():
        _, file_name, order_json, report_json = max(rows, key=lambda x: x[0])
        order = _strict(order_json)
        if order is None or not isinstance(order.get("righe"), list):
            continue
        report = _strict(report_json) or {}
        cv = report.get("customer_validation")
        cust = cv.get("matched_customer_id") if isinstance(cv, dict) else None
        cust = cust if cust else None
        ref = order.get("riferimento_cliente")
        date = _text(order.get("data_ordine"))
        for i, line in enumerate(order["righe"]):
            line = line if isinstance(line, dict) else {}
            code = _text(line.get("codice"))
            raw_desc = _text(line.get("descrizione_raw"))
            p = products.loc[code] if code is not None and code in products.index else None
            no_category = p is None or _s(p["categoria"]) is None
            expected.append((
                f"{doc}-{i}", ref if ref not in (None, "") else f"AUTO-{doc}", date,
                _date_id(date) if date and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date) else None,
                cust, code, raw_desc if raw_desc not in (None, "") else _text(line.get("descrizione")),
                _num(line.get("quantita")), _num(line.get("prezzo_unitario")), _num(line.get("importo")),
                report.get("validation_status") or "VALID", cust not in customers or no_category,
                _text(order.get("fonte")) or file_name,
            ))
    got = [
        (r["Riga_ID"], r["Numero_Ordine"], r["Data_Ordine"], r["Data_ID"], r["Cliente_ID"], r["Codice_Articolo"],
         r["Descrizione_Riga"], r["Quantita"], r["Prezzo_Unitario"], r["Importo_Riga"], r["Stato_Validazione"],
         r["Dati_Incompleti"], r["Documento_Origine"])
        for r in gold.fact_from_documents(spark, folder).collect()
    ]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
