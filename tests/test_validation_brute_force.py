"""Order validation against a plain-Python version of the rules, on whole tables."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from orderlake.plans import intake
from tests.test_answers_brute_force import clean, confidence, parse

WS = " \t\r\n"
SUFFIXES = ("srl", "spa", "snc", "sas")


def _latest_orders(raw):
    latest = {}
    for r in raw.drop_duplicates(subset=["response_id"]).itertuples(index=False):
        if r.document_id not in latest or r.response_id > latest[r.document_id].response_id:
            latest[r.document_id] = r
    orders = {}
    for doc, r in latest.items():
        obj = parse(clean(r.raw_text))
        if obj is None:
            continue
        conf = confidence(obj.get("confidenza"))
        if obj.get("tipo") == "ordine" and conf is not None and conf >= 0.8:
            orders[doc] = obj
    return orders


def _text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def _blank(v):
    return v is None or (isinstance(v, str) and v.strip() == "")


def _num(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, Decimal):
        return v
    if isinstance(v, (int, float)):
        return Decimal(str(v))
    if isinstance(v, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v):
        return Decimal(v)
    return None


def _norm(s):
    s = s.lower().replace(".", "")
    s = re.sub(r"[^\w]+|_", " ", s)
    words = s.split()
    if words and words[-1] in SUFFIXES:
        words = words[:-1]
    return " ".join(words)


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _resolve(name, masters):
    if name is None or name.strip() == "":
        return "MISSING", None
    q = _norm(name)
    exact = [m for m, n in masters if n == q]
    if len(exact) == 1:
        return "EXACT", exact[0]
    if exact:
        return "UNKNOWN", None
    digits = re.findall(r"\d+", q)
    sims = {}
    for m, n in masters:
        if re.findall(r"\d+", n) == digits:
            longer = max(len(q), len(n))
            sims[m] = 1 - _lev(q, n) / longer if longer else 1.0
    best = max(sims.values()) if sims else None
    winners = [m for m, s in sims.items() if s == best]
    if best is not None and best >= 0.85 and len(winners) == 1:
        return "FUZZY", winners[0]
    return "UNKNOWN", None


def _iso(v):
    if not isinstance(v, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return False
    try:
        dt.date(int(v[:4]), int(v[5:7]), int(v[8:10]))
    except ValueError:
        return False
    return True


def _issues(order, masters, customers, products):
    status, cust = _resolve(_text(order.get("cliente_raw")), masters)
    found = []  # (line_number or None, code, severity)
    if _blank(_text(order.get("cliente_raw"))):
        found.append((None, "CUSTOMER_MISSING", "ERROR"))
    if status == "UNKNOWN":
        found.append((None, "CUSTOMER_UNKNOWN", "ERROR"))
    if status == "FUZZY":
        found.append((None, "CUSTOMER_FUZZY", "INFO"))
    vat = _text(order.get("partita_iva"))
    if status in ("EXACT", "FUZZY") and not _blank(vat) and customers[cust]["partita_iva"] is not None:
        if re.sub(r"\s+", "", vat).upper() != re.sub(r"\s+", "", customers[cust]["partita_iva"]).upper():
            found.append((None, "VAT_MISMATCH", "ERROR"))
    if not _iso(_text(order.get("data_ordine"))):
        found.append((None, "DATE_INVALID", "WARNING"))
    righe = order.get("righe") if isinstance(order.get("righe"), list) else []
    if not righe:
        found.append((None, "LINE_EMPTY", "WARNING"))
    seen = set()
    for n, line in enumerate(righe, 1):
        line = line if isinstance(line, dict) else {}
        fields = ["descrizione_raw", "codice", "descrizione", "quantita", "unita", "prezzo_unitario", "importo"]
        empty = all(_blank(_text(line.get(f))) for f in fields)
        code = _text(line.get("codice"))
        code_t = code.strip(WS) if code is not None else None
        known = code_t is not None and code_t != "NON_TROVATO" and code_t in products
        q, p, a = (_num(line.get(f)) for f in ("quantita", "prezzo_unitario", "importo"))
        if empty:
            found.append((n, "LINE_EMPTY", "WARNING"))
        else:
            if not _blank(code_t) and not known:
                found.append((n, "PRODUCT_UNKNOWN", "ERROR"))
            if _blank(code):
                found.append((n, "PRODUCT_MISSING", "ERROR"))
            if line.get("quantita") is None:
                found.append((n, "QTY_MISSING", "ERROR"))
            if any(line.get(f) is not None and _num(line.get(f)) is None
                   for f in ("quantita", "prezzo_unitario", "importo")):
                found.append((n, "NUMBER_INVALID", "ERROR"))
            if q is not None and q <= 0:
                found.append((n, "QTY_INVALID", "ERROR"))
            if q is not None and p is not None and a is not None:
                if abs(a - (q * p).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) > Decimal("0.01"):
                    found.append((n, "AMOUNT_MISMATCH", "ERROR"))
        if known:
            cat = products[code_t]
            unit = _text(line.get("unita"))
            doc_u = unit.strip(WS).lower() if unit is not None and unit.strip(WS) else None
            cat_u = cat["unita_misura"].strip(WS).lower() if cat["unita_misura"] and \
                cat["unita_misura"].strip(WS) else None
            if doc_u is None or doc_u != cat_u:
                found.append((n, "UNIT_MISMATCH", "WARNING"))
            listed = cat["prezzo_listino"]
            if p is not None and listed is not None and p != listed:
                minor = abs(p - listed) * 100 < listed * 5
                found.append((n, "PRICE_MINOR" if minor else "PRICE_MAJOR", "WARNING" if minor else "ERROR"))
            elif p is not None and listed is None:
                found.append((n, "PRICE_MAJOR", "ERROR"))
            if q is not None:
                key = (code_t, q)
                if key in seen:
                    found.append((n, "LINE_DUPLICATE", "WARNING"))
                seen.add(key)
    return found, cust, len(righe)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_validation_report_matches_python(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    raw = pd.read_parquet(f"{folder}/raw_extractions.parquet")
    cm = pd.read_parquet(f"{folder}/customer_master.parquet").drop_duplicates(subset=["id"], keep="last")
    customers = {r["id"]: r for r in cm.to_dict("records")}
    masters = [(i, _norm(r["ragione_sociale"] or "")) for i, r in customers.items()]
    pc = pd.read_parquet(f"{folder}/product_catalog.parquet").drop_duplicates(subset=["codice"], keep="last")
    products = {r["codice"]: r for r in pc.to_dict("records")}
    expected = {}
    for doc, order in _latest_orders(raw).items():
        found, cust, n_lines = _issues(order, masters, customers, products)
        errors = sorted((f"L{n}:{c}" if n else c) for n, c, s in found if s == "ERROR")
        warnings = sorted((f"L{n}:{c}" if n else c) for n, c, s in found if s == "WARNING")
        status = "INVALID" if errors else ("WARNING" if warnings else "VALID")
        expected[doc] = (status, cust, n_lines, errors, warnings)
    got = {r["document_id"]: (r["validation_status"], r["matched_customer_id"], r["total_lines"],
                              list(r["blocking_issues"]), list(r["review_required"]))
           for r in intake.validation_report(spark, folder).collect()}
    assert set(got) == set(expected)
    diffs = {d: (got[d], expected[d]) for d in got if got[d] != expected[d]}
    assert not diffs, list(diffs.items())[:5]


def _tidy_date(v):
    if not isinstance(v, str) or _iso(v):
        return v
    for pattern, order in ((r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", "dmy"),
                           (r"([0-9]{2})-([0-9]{2})-([0-9]{4})", "dmy"),
                           (r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", "ymd")):
        m = re.fullmatch(pattern, v)
        if m:
            a, b, c = (int(x) for x in m.groups())
            y, mo, d = (c, b, a) if order == "dmy" else (a, b, c)
            try:
                return dt.date(y, mo, d).isoformat()
            except ValueError:
                return v
    return v


def _notes_qty(note, code):
    if not isinstance(note, str) or _blank(code):
        return None
    vals = {Decimal(v.replace(",", ".")) for v in
            re.findall("(?i)" + re.escape(code) + r" *x *([0-9]+(?:[.,][0-9]+)?)", note)}
    vals = {v for v in vals if v > 0}
    return vals.pop() if len(vals) == 1 else None


def _repair(order, found, status, cust, customers, products):
    line_sev = {}
    for n, _, s in found:
        if n:
            line_sev.setdefault(n, set()).add(s)
    righe = [dict(x) if isinstance(x, dict) else {} for x in order.get("righe") or []]
    qty_found = {n: _notes_qty(order.get("note"), (_text(ln.get("codice")) or "").strip(WS))
                 for n, ln in enumerate(righe, 1) if ln.get("quantita") is None}
    blocking = set()
    for n, code, sev in found:
        line = righe[n - 1] if n else {}
        qty_bad = line.get("quantita") is not None and _num(line.get("quantita")) is None
        fixable = (code in ("PRICE_MAJOR", "AMOUNT_MISMATCH") or (code == "NUMBER_INVALID" and not qty_bad)
                   or (code == "QTY_MISSING" and qty_found.get(n) is not None))
        if (sev == "ERROR" and not fixable) or code == "LINE_EMPTY":
            blocking.add(code)
    if blocking:
        return None
    for n, line in enumerate(righe, 1):
        code_t = (_text(line.get("codice")) or "").strip(WS)
        if line_sev.get(n, set()) & {"ERROR", "WARNING"} and code_t in products:
            cat = products[code_t]
            q = _num(line.get("quantita"))
            q = q if q is not None else qty_found.get(n)
            q = q.quantize(Decimal("0.001"), rounding=ROUND_HALF_UP) if q is not None else None
            line["unita"] = cat["unita_misura"]
            line["prezzo_unitario"] = cat["prezzo_listino"]
            line["quantita"] = q
            line["importo"] = (q * cat["prezzo_listino"]).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) \
                if q is not None and cat["prezzo_listino"] is not None else None
    fixed = dict(order, righe=righe, data_ordine=_tidy_date(_text(order.get("data_ordine"))))
    ref = _text(order.get("riferimento_cliente"))
    fixed["riferimento_cliente"] = " ".join(ref.split()) or None if ref is not None else None
    if status in ("EXACT", "FUZZY"):
        fixed["cliente_raw"] = customers[cust]["ragione_sociale"].strip(WS)
    return fixed


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_validate_and_repair_matches_python(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    raw = pd.read_parquet(f"{folder}/raw_extractions.parquet")
    cm = pd.read_parquet(f"{folder}/customer_master.parquet").drop_duplicates(subset=["id"], keep="last")
    customers = {r["id"]: r for r in cm.to_dict("records")}
    masters = [(i, _norm(r["ragione_sociale"] or "")) for i, r in customers.items()]
    pc = pd.read_parquet(f"{folder}/product_catalog.parquet").drop_duplicates(subset=["codice"], keep="last")
    products = {r["codice"]: r for r in pc.to_dict("records")}

    def status_of(order):
        found, cust, n_lines = _issues(order, masters, customers, products)
        sevs = {s for _, _, s in found}
        st = "INVALID" if "ERROR" in sevs else ("WARNING" if "WARNING" in sevs else "VALID")
        return st, found, _resolve(_text(order.get("cliente_raw")), masters)[0], cust, n_lines

    expected = {}
    for doc, order in _latest_orders(raw).items():
        first, found, cstatus, cust, n_lines = status_of(order)
        final, attempts, corr = first, 0, None
        current = order
        while final == "INVALID" and attempts < 2:
            fixed = _repair(current, found, cstatus, cust, customers, products)
            corr = fixed is not None
            if not corr:
                break
            attempts += 1
            current = fixed
            final, found, cstatus, cust, _ = status_of(current)
        expected[doc] = (first, final, attempts, corr, n_lines)
    got = {r["document_id"]: (r["first_status"], r["final_status"], r["attempts"], r["correggibile"],
                              r["lines_final"])
           for r in intake.validate_and_repair(spark, folder).collect()}
    assert set(got) == set(expected)
    diffs = {d: (got[d], expected[d]) for d in got if got[d] != expected[d]}
    assert not diffs, list(diffs.items())[:5]
