"""Answer cleaning, parsing, gating and routing against a plain-Python version of the rules.

Every row of the answer table at two scales (one with nulls, repeats and
damaged texts) is compared.
"""

import json
import re

import pytest

from orderlake.plans import intake

WS = " \t\r\n"


def clean(raw):
    t = (raw or "").strip(WS)
    if not t.startswith("```"):
        return t
    inner = t[3:]
    end = inner.find("```")
    if end >= 0:
        inner = inner[:end]
    if inner.startswith("json"):
        inner = inner[4:]
    return inner.strip(WS)


def _no_constants(name):
    raise ValueError(name)


def _unique_keys(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def parse(text):
    try:
        obj = json.loads(text, parse_constant=_no_constants, object_pairs_hook=_unique_keys)
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def confidence(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v):
        return float(v)
    return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_and_route_match_python(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    raw = intake.raw_answers(spark, folder).dropDuplicates(["response_id"]).collect()
    parsed = {r["response_id"]: r for r in intake.parse_responses(spark, folder).collect()}
    cleaned = {r["response_id"]: r["cleaned"] for r in intake.clean_response(spark, folder).collect()}
    assert len(parsed) == len(raw)
    latest = {}
    for r in raw:
        rid, text = r["response_id"], r["raw_text"]
        c = clean(text)
        assert cleaned[rid] == c
        obj = parse(c)
        got = parsed[rid]
        assert got["parse_ok"] == (obj is not None), c[:80]
        if obj is None:
            assert got["tipo"] == "umano" and got["confidenza"] == 0.0
            assert got["motivo"] == "Errore parsing JSON. Risposta raw: " + c[:300]
            tipo, conf, motivo = "umano", 0.0, got["motivo"]
        else:
            for key in ("tipo", "cliente_raw", "riferimento_cliente", "data_ordine", "note", "motivo"):
                if not isinstance(obj.get(key), (dict, list, float)):
                    assert got[key] == as_text(obj.get(key)), key
            assert got["confidenza"] == confidence(obj.get("confidenza"))
            righe = obj.get("righe")
            assert got["n_righe"] == (len(righe) if isinstance(righe, list) else None)
            tipo, conf, motivo = obj.get("tipo"), confidence(obj.get("confidenza")), obj.get("motivo")
        assert got["fonte"] == r["file_name"]
        doc = r["document_id"]
        if doc not in latest or rid > latest[doc][0]:
            latest[doc] = (rid, tipo, conf, motivo)
    routes = {r["document_id"]: r for r in intake.route_documents(spark, folder).collect()}
    assert set(routes) == set(latest)
    for doc, (_, tipo, conf, motivo) in latest.items():
        gated = tipo != "umano" and (conf is None or conf < 0.8)
        final = "umano" if gated else tipo
        route = final if final in ("info", "quotazione", "ordine", "umano") else "altro"
        assert routes[doc]["route"] == route, doc
        if route == "umano":
            expected = "confidenza sotto soglia" if gated else (as_text(motivo) or "non specificato")
            assert routes[doc]["motivo"] == expected, doc
        else:
            assert routes[doc]["motivo"] is None
