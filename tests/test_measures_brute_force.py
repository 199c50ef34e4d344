"""The merged fact table and the measures over it against pandas, on whole tables.

The inputs are the document and history fact rows (checked on their own in
test_gold_brute_force); the merge rule and every measure are recomputed here.
"""

from decimal import Decimal

import pandas as pd
import pytest

from orderlake import schemas
from orderlake.plans import gold


def _key(v):
    """Sort key with nulls first, as in the merge rule."""
    return (0, "") if v is None or (isinstance(v, float) and pd.isna(v)) else (1, v)


def _merge(docs, hist):
    others = [n for n in schemas.FACT_NAMES if n != "Riga_ID"]
    best, unkeyed = {}, set()
    for prio, rows in ((1, docs), (0, hist)):
        for r in rows:
            if r["Riga_ID"] is None:
                unkeyed.add(tuple(r[c] for c in schemas.FACT_NAMES))
                continue
            k = (prio, *[_key(r[c]) for c in others])
            if r["Riga_ID"] not in best or k > best[r["Riga_ID"]][0]:
                best[r["Riga_ID"]] = (k, r)
    rows = [tuple(r[c] for c in schemas.FACT_NAMES) for _, r in best.values()] + list(unkeyed)
    return pd.DataFrame(rows, columns=schemas.FACT_NAMES)


def _as_set(df):
    return sorted(map(repr, df.astype(object).where(df.notna(), None).itertuples(index=False)))


def _money(values):
    vals = [Decimal(str(v)) for v in values if v is not None and not pd.isna(v)]
    return float(sum(vals)) if vals else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fact_and_measures_match_pandas(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    docs = [r.asDict() for r in gold.fact_from_documents(spark, folder).collect()]
    hist = [r.asDict() for r in gold.fact_from_history(spark, folder).collect()]
    fact = _merge(docs, hist)
    got = pd.DataFrame([r.asDict() for r in gold.fact_orders(spark, folder).collect()], columns=schemas.FACT_NAMES)
    assert _as_set(got) == _as_set(fact)

    total = _money(fact["Importo_Riga"])
    kpi = gold.kpi_summary(spark, folder).first()
    triples = {(o, c, n) for o, c, n in fact[["Origine_Dati", "Cliente_ID", "Numero_Ordine"]]
               .astype(object).where(fact[["Origine_Dati", "Cliente_ID", "Numero_Ordine"]].notna(), None)
               .itertuples(index=False)}
    assert kpi["orders"] == len(triples)
    assert kpi["customers"] == fact["Cliente_ID"].dropna().nunique()
    assert kpi["revenue"] == pytest.approx(total, rel=1e-12)

    products = pd.read_parquet(f"{folder}/product_catalog.parquet").drop_duplicates("codice", keep="last")
    category = dict(zip(products["codice"], products["categoria"]))
    fact["Categoria"] = [category.get(c) if c is not None else None for c in fact["Codice_Articolo"]]
    expected = {}
    missing = "<no category>"
    for cat, grp in fact.groupby(fact["Categoria"].fillna(missing), dropna=False):
        expected[None if cat == missing else cat] = (len(grp), _money(grp["Importo_Riga"]) or 0.0)
    rows = {r["Categoria"]: r for r in gold.revenue_by_category(spark, folder).collect()}
    assert set(rows) == set(expected)
    for cat, (lines, revenue) in expected.items():
        assert rows[cat]["lines"] == lines and rows[cat]["revenue"] == pytest.approx(revenue, rel=1e-12)
        better = sum(1 for _, r in expected.values() if r > revenue)
        assert rows[cat]["rank"] == 1 + better

    dated = fact[fact["Data_ID"].notna()]
    months = {}
    for m, grp in dated.groupby((dated["Data_ID"] // 100 % 100).astype(int)):
        months[m] = (_money(grp["Importo_Riga"]), (grp["Data_ID"] // 10000).nunique())
    season = {r["NumeroMese"]: r for r in gold.seasonality(spark, folder).collect()}
    assert set(season) == set(months)
    for m, (revenue, years) in months.items():
        assert season[m]["years"] == years
        assert season[m]["revenue"] == pytest.approx(revenue, rel=1e-12)
