"""Readers and writers: CSV exports, service CSV dialect, document files, history paths.

Rows are made up for the tests.
"""

import csv
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.sinks import writers
from orderlake.sources import documents, history, masters


def test_customer_csv_keeps_text_exactly(spark, scratch):
    path = os.path.join(scratch, "clienti.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("id,ragione_sociale,partita_iva,indirizzo,cap,citta,provincia,email,telefono\n")
        fh.write('CLI-1," Città ""Nuova"" S.r.l. ",,"Via 1, int. 2",00123,Forlì,FC,,0612\n')
        fh.write('CLI-1,Doppio,IT1,,04011,,,"",\n')
    rows = masters.read_customers(spark, path).collect()
    assert rows[0]["ragione_sociale"] == ' Città "Nuova" S.r.l. '
    assert rows[0]["cap"] == "00123" and rows[0]["telefono"] == "0612" and rows[0]["partita_iva"] is None
    assert rows[0]["indirizzo"] == "Via 1, int. 2"
    assert rows[1]["email"] == "" and rows[1]["telefono"] is None


def test_product_csv_prices_and_bare_quote(spark, scratch):
    path = os.path.join(scratch, "articoli.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("codice,descrizione,categoria,unita_misura,prezzo_listino\n")
        fh.write('FER-1,"Tubo 1/2"" Ø20 m²",Idraulica,mt,12.3456\n')
        fh.write("FER-2,Vite,,pz,0\n")
    rows = masters.read_products(spark, path).collect()
    assert rows[0]["descrizione"] == 'Tubo 1/2" Ø20 m²' and rows[0]["prezzo_listino"] == Decimal("12.3456")
    assert rows[1]["categoria"] is None and rows[1]["prezzo_listino"] == Decimal("0.0000")


def test_history_missing_paths(spark, scratch):
    lines_path = os.path.join(scratch, "lines.csv")
    with open(lines_path, "w", encoding="utf-8") as fh:
        fh.write("id_riga,id_ordine,codice_articolo,descrizione_articolo,quantita,prezzo_unitario,importo_riga\n")
        fh.write("R1,O1,FER-1,vite,2,1.5,3.00\n")
        fh.write("R2,O1,FER-1,vite,due,1.5,\n")
    headers, lines = history.read_history(spark, os.path.join(scratch, "nope.csv"), lines_path)
    assert headers.count() == 0 and headers.columns == schemas.HEADER_COLUMNS
    got = lines.collect()
    assert got[0]["quantita"] == Decimal("2.000") and got[1]["quantita"] is None
    headers, lines = history.read_history(spark, os.path.join(scratch, "a.csv"), os.path.join(scratch, "b.csv"))
    assert lines.count() == 0 and lines.schema == schemas.LINE_SCHEMA


def test_service_csv_round_trip(spark, scratch):
    schema = "Cliente_ID string, Cliente string, Quantita double, Data date, Flag boolean, Prezzo decimal(14,4)"
    rows = [
        ("C;1", ' Città "Alta"\nseconda riga ', 12345678.5, None, True, Decimal("1.5000")),
        ("C2", "", 0.000125, None, None, None),
        (None, "007", -3.0, None, False, Decimal("0.0000")),
    ]
    df = spark.createDataFrame(rows, schema).withColumn("Data", F.to_date(F.lit("2024-03-05")))
    path = os.path.join(scratch, "svc")
    writers.write_service_csv(df, path)
    parts = [f for f in os.listdir(path) if f.endswith(".csv")]
    raw = b"".join(open(os.path.join(path, f), "rb").read() for f in parts)
    assert all(open(os.path.join(path, f), "rb").read().startswith(b"\xef\xbb\xbf") for f in parts)
    assert b"E7" not in raw and b"E-" not in raw and b"12345678.5" in raw
    back = writers.read_service_csv(spark, path, df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_read_document_files_glob(spark, scratch):
    for doc, name, text in [("D1", "a.pdf", "uno"), ("D2", "b.pdf", "dùe")]:
        os.makedirs(os.path.join(scratch, doc))
        with open(os.path.join(scratch, doc, name), "wb") as fh:
            fh.write(text.encode("utf-8"))
    with open(os.path.join(scratch, "notes.txt"), "w") as fh:
        fh.write("x")
    rows = {r["document_id"]: r for r in documents.read_document_files(spark, scratch).collect()}
    assert set(rows) == {"D1", "D2"}
    assert rows["D2"]["file_name"] == "b.pdf" and rows["D2"]["content"].decode("utf-8") == "dùe"
    assert rows["D2"]["n_bytes"] == len("dùe".encode("utf-8"))


def test_document_file_list_has_no_block_locations(spark, scratch):
    os.makedirs(f"{scratch}/D1")
    with open(f"{scratch}/D1/a.pdf", "w") as file:
        file.write("x")
    setting = spark.conf.get(documents.NO_LOCATIONS)
    read = documents.read_document_files(spark, scratch)
    relation = read._jdf.queryExecution().analyzed().collectLeaves().head().relation()
    assert "Located" not in relation.location().allFiles().head().getClass().getSimpleName()
    assert spark.conf.get(documents.NO_LOCATIONS) == setting


def test_service_csv_keeps_any_double(spark, scratch):
    values = [1 / 3, 0.1 + 0.2, 1e-30, -2.5e-7, 1.7976931348623157e308, 12345678901.25, 1e22, 100.0, 0.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "n int, v double")
    path = os.path.join(scratch, "doubles")
    writers.write_service_csv(df, path)
    back = writers.read_service_csv(spark, path, df.schema)
    assert [r["v"] for r in back.orderBy("n").collect()] == values


def test_named_csv_files(spark, scratch):
    """Each key gets one file of its own name, whole and in order; rows are made up."""
    rows = [("b.csv", i, None if i == 3 else f'say "{i}"; ok', 0.5 * i) for i in range(200, 0, -1)]
    rows += [("a/1.csv", 2, "second\nline", 1.0), ("a/1.csv", 1, "", None), ("x" * 400 + ".csv", 1, "é", 2.0)]
    df = spark.createDataFrame(rows, "file string, n int, Testo string, `Prezzo unitario` double").repartition(7)
    for _ in range(2):  # a second run replaces files of the same names
        writers.write_csv_per_key(df, "file", ["n"], ["Testo", "Prezzo unitario"], f"file:{scratch}/out")
    names = sorted(os.listdir(f"{scratch}/out"))
    assert [n for n in names if not n.startswith("x")] == ["a%2F1.csv", "b.csv"] and len(names) == 3
    assert len(names[-1]) == 255 and names[-1].endswith("x.csv")
    with open(f"{scratch}/out/a%2F1.csv", "rb") as file:
        assert file.read() == '\ufeffTesto;Prezzo unitario\n"";\n"second\nline";1\n'.encode()
    with open(f"{scratch}/out/b.csv", encoding="utf-8-sig", newline="") as file:
        read = list(csv.reader(file, delimiter=";"))
    assert read[1:] == [["" if i == 3 else f'say "{i}"; ok', f"{0.5 * i:g}"] for i in range(1, 201)]


def test_failed_export_leaves_no_file(spark, scratch):
    df = spark.range(500).select(F.format_string("f%d.csv", F.col("id") % 50).alias("file"), "id", F.when(
        F.col("id") == 499, F.raise_error(F.lit("broken row"))).otherwise(F.lit("x")).cast("string").alias("t"))
    with pytest.raises(Exception, match="broken row"):
        writers.write_csv_per_key(df, "file", ["id"], ["t"], f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out") or os.listdir(f"{scratch}/out") == []


def test_large_service_csv_is_split_into_files(spark, scratch):
    rows = spark.range(10, numPartitions=1).select("id", F.lit("two\nlines; \"quoted\"").alias("text"))
    writers.write_service_csv(rows, f"{scratch}/csv", rows_per_file=4)
    files = [name for name in os.listdir(f"{scratch}/csv") if name.endswith(".csv")]
    assert len(files) == 3
    for name in files:
        with open(f"{scratch}/csv/{name}", "rb") as file:
            assert file.read().startswith("﻿id;text\n".encode())
    assert sorted(writers.read_service_csv(spark, f"{scratch}/csv", rows.schema).collect()) == sorted(rows.collect())
