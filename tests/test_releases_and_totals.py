"""Published versions of several tables, and totals by any attributes. All rows are made up."""

import os
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from orderlake.operators import analytics
from orderlake.sinks import releases


def test_readers_see_whole_versions(spark, scratch):
    root = f"file:{scratch}/gold"
    frame = lambda rows: spark.createDataFrame(rows, "k string, x double")
    assert releases.read_version(spark, root) == {}
    first = {"fact": frame([("a", 1.0), ("a", 1.0), (None, None), ("b", 2.0)]), "dim": frame([("a", 0.0)])}
    assert releases.publish_version(first, root) == 1
    reader = releases.read_version(spark, root)

    broken = {"fact": frame([("z", 9.0)]), "dim": frame([("a", 0.0)]).withColumn(
        "x", F.raise_error(F.lit("disk full")).cast("double"))}
    with pytest.raises(Exception, match="disk full"):
        releases.publish_version(broken, root)
    assert releases.published_versions(root) == [1] and releases.read_version(spark, root)["fact"].count() == 4

    second = {"fact": frame([("a", 1.0), (None, None), ("b", 3.0)]).withColumn("my col", F.lit(None).cast("int")),
              "dim": frame([("a", 0.0)]).limit(0)}
    assert releases.publish_version(second, root) == 2
    assert reader["fact"].count() == 4 and releases.read_version(spark, root)["fact"].count() == 3
    assert releases.read_version(spark, root, 1)["dim"].count() == 1
    changes = lambda n: {r[0]: tuple(r[1:]) for r in releases.version_changes(spark, root, n).collect()}
    assert changes(1) == {"fact": (4, 4, 0), "dim": (1, 1, 0)}
    assert changes(2) == {"fact": (3, 1, 2), "dim": (0, 0, 1)}
    assert sorted(os.listdir(f"{scratch}/gold/versions")) == ["1.json", "2.json"]


def test_totals_equal_brute_force(spark):
    customers = {"C1": "RM", "C2": "MI", "C3": None}
    products = {"P1": "Utensili", "P2": "Idraulica"}
    rows = [("S", "C1", "1", "P1", 10.0), ("S", "C1", "1", "P2", 5.0), ("S", "C2", "1", "P1", 7.5), ("S", "C3", "2", "P9", None),
            ("S", None, None, None, 1.25), ("S", None, None, "P1", None), ("P", "C1", "1", "P1", 10.0), ("S", "C9", "3", "P2", 0.1)]
    fact = spark.createDataFrame(
        rows, "Origine_Dati string, Cliente_ID string, Numero_Ordine string, Codice_Articolo string, Importo_Riga double")
    dims = {"Cliente_ID": spark.createDataFrame(list(customers.items()), "Cliente_ID string, Provincia string"),
            "Codice_Articolo": spark.createDataFrame(list(products.items()), "Codice_Articolo string, Categoria string")}
    names = ["Categoria", "Provincia"]
    got = analytics.star_totals(fact, dims, names)
    assert got.columns == ["livello", *names, "lines", "revenue", "orders", "avg_order_value"]
    expected = {}
    for level in [c for n in range(3) for c in combinations(names, n)]:
        for source, customer, number, product, amount in rows:
            values = {"Categoria": products.get(product), "Provincia": customers.get(customer)}
            key = (",".join(level), *[values[a] if a in level else None for a in names])
            group = expected.setdefault(key, [0, 0.0, set()])
            group[0] += 1
            group[1] += amount or 0
            group[2].add((source, customer, number))
    assert {tuple(r[:3]): tuple(r[3:6]) for r in got.collect()} == {
        k: (n, pytest.approx(revenue), len(orders)) for k, (n, revenue, orders) in expected.items()}
    assert analytics.star_totals(fact.limit(0), dims, names).count() == 0
    with pytest.raises(ValueError, match="Colore"):
        analytics.star_totals(fact, dims, ["Colore"])


def test_table_made_from_a_written_one(spark, scratch):
    """A table may be derived from one that the same version has just written."""
    root = f"{scratch}/derived"
    number = releases.publish_version({"a": spark.range(3), "b": lambda written: written["a"].where("id > 0")}, root)
    assert {name: df.count() for name, df in releases.read_version(spark, root, number).items()} == {"a": 3, "b": 2}
    assert {tuple(r) for r in releases.version_changes(spark, root, number).collect()} == {("a", 3, 3, 0), ("b", 2, 2, 0)}


def test_totals_spread_over_many_tasks(spark):
    """Each order counts once in every subtotal, so that a task gets few orders; the row is made up for the test."""
    fact = spark.range(1).selectExpr("'o' Origine_Dati", "'c' Cliente_ID", "'n' Numero_Ordine", "1D Importo_Riga")
    totals = analytics.star_totals(fact, {"Cliente_ID": spark.range(1).selectExpr("'c' Cliente_ID", "'MI' Provincia")}, ["Provincia"])
    assert [r["orders"] for r in totals.collect()] == [1, 1]
    assert "REPARTITION_BY_NUM" in totals._jdf.queryExecution().executedPlan().toString()
