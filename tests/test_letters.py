"""Reading order letters in running text, on made-up letters."""

import re
from itertools import product
from math import inf
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from orderlake.operators import letters

KNOWN = [  # made-up items of orders already read
    ("A", 1, "colla taglia 9 nero", 6, "pz", "P1"), ("A", 2, "dadi grandi", 24, None, "P2"),
    ("B", 1, "la solita colla", 3, "conf", "P1"), ("B", 2, "set 3 chiavi", 9, "pz", "P3"),
    ("C", 1, "dadi grandi", 12, "conf", "P2"),
]
PRODUCTS = [("P1", "Colla taglia 9 nero"), ("P2", "Dado M8 zincato"), ("P3", "Set 3 chiavi"), ("P4", "Guanti da lavoro")]


@pytest.fixture(scope="module")
def learned(spark):
    known = spark.createDataFrame(KNOWN, "document_id string, posizione int, descrizione_raw string, quantita int, "
                                         "unita string, codice string").withColumn("quantita", F.col("quantita").cast("decimal(24,9)"))
    return known, spark.createDataFrame(PRODUCTS, "codice string, descrizione string")


def read(spark, learned, texts):
    rows = [("A", "colla taglia 9 nero 6 pz dadi grandi 24"), ("B", "la solita colla 3 conf set 3 chiavi 9 pz"),
            ("C", "12 conf dadi grandi"), *texts]
    df = spark.createDataFrame(rows, "document_id string, testo string")
    return sorted((r.document_id, r.posizione, r.descrizione_raw, r.quantita, r.unita, r.codice)
                  for r in letters.read_letters(df, *learned).collect())


def test_letters_are_read_in_any_known_layout(spark, learned):
    got = read(spark, learned, [
        ("X", "la solita colla  4 pz\nSet 3 chiavi 2 guanti da lavoro 30 pz"),
        ("Y", "3 pz set 3 chiavi 9 conf colla taglia 9 nero"),
        ("Y", "3 pz set 3 chiavi 9 conf colla taglia 9 nero"),
        ("Z", "2,5 conf qualcosa di mai visto"), ("none", None), ("blank", " \n "), ("no number", "dadi grandi pz")])
    assert got == [
        ("X", 1, "la solita colla", 4.0, "pz", "P1"), ("X", 2, "Set 3 chiavi", 2.0, None, "P3"),
        ("X", 3, "guanti da lavoro", 30.0, "pz", "P4"),
        ("Y", 1, "set 3 chiavi", 3.0, "pz", "P3"), ("Y", 2, "colla taglia 9 nero", 9.0, "conf", "P1"),
        ("Z", 1, "qualcosa di mai visto", 2.5, "conf", None)]


def test_only_layouts_in_use_are_tried(spark, learned):
    seen = spark.createDataFrame([("A", "colla taglia 9 nero 6 pz dadi grandi 24"), ("C", "12 conf dadi grandi"),
                                  ("B", "something else")], "document_id string, testo string")
    assert letters.layout_shares(seen, learned[0]) == {
        ("name", "quantity", "unit"): 0.5, ("quantity", "unit", "name"): 0.5}
    assert len(letters.layout_shares(seen.limit(0), learned[0])) == 6


def test_without_known_orders_the_catalog_teaches(spark, learned):
    known, products = learned
    df = spark.createDataFrame([("X", "Set 3 chiavi 7 Guanti da lavoro 2")], "document_id string, testo string")
    got = letters.read_letters(df, known.limit(0), products).orderBy("posizione").collect()
    assert [(r.codice, r.quantita) for r in got] == [("P3", 7.0), ("P4", 2.0)]
    assert letters.read_letters(df.limit(0), known, products.limit(0)).count() == 0


def places_of(layout, kinds):
    """Whether the parts, one for each word, form whole items in the order of the layout."""
    text = "".join(k[0] for k in kinds)
    item = {"name": "n+", "quantity": "q", "unit": "u?"}
    return re.fullmatch("(" + "".join(item[p] for p in layout) + ")+", text) is not None


@pytest.mark.parametrize("layout", letters.LAYOUTS)
def test_readings_have_the_form_of_the_layout_whenever_one_has(layout):
    total = SimpleNamespace(distinct=9, named=20, first=6, last=6, quantity=6, unit=4)
    word = lambda number: SimpleNamespace(text="w", number=number, together=1, named=2, first=1, last=1, quantity=int(number), unit=1)
    for numbers in product([False, True], repeat=5):
        chance, places = letters.best_reading([word(n) for n in numbers], layout, total)
        possible = any(
            places_of(layout, kinds) and all(n or k != "quantity" for n, k in zip(numbers, kinds))
            for kinds in product(layout, repeat=5))
        assert (chance > -inf) == possible
        if possible:
            kinds = [layout[p] for p in places]
            assert places_of(layout, kinds) and all(n or k != "quantity" for n, k in zip(numbers, kinds))
