"""Recorded calls: none that was answered is made again. Requests and answers are made up."""

import base64
import os
import uuid

import pytest
from pyspark.sql import functions as F

from orderlake.operators import calls, extraction
from tests.helpers import customers, products


def _log(folder, text):
    """Note a call where the test can count it, as tasks run in other processes."""
    with open(f"{folder}/{uuid.uuid4().hex}", "w") as file:
        file.write(text)


def _sent(folder):
    sent = []
    for name in os.listdir(folder):
        with open(f"{folder}/{name}") as file:
            sent.append(file.read())
    return sorted(sent)


def test_only_unanswered_requests_are_sent_again(spark, scratch):
    log, record = f"{scratch}/log", f"file:{scratch}/record"
    os.makedirs(log)
    texts = ["a", "b", "b", "", None, "bad"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")

    def service(text, broken=True):
        _log(log, text)
        if broken and text == "bad":
            raise ValueError("no answer")
        return text.upper()

    first = {r["request_id"]: r for r in calls.call_once(df, ["text"], service, record).collect()}
    assert len(first) == 4 and _sent(log) == ["", "a", "b", "bad"]
    assert sorted(r["error"] if r["answer"] is None else r["answer"] for r in first.values()) == ["", "A", "B", "ValueError: no answer"]
    second = calls.call_once(df, ["text"], lambda t: service(t, False), record).collect()
    assert sorted((r["answer"], r["error"], r["calls"]) for r in second) == [
        ("", None, 1), ("A", None, 1), ("B", None, 1), ("BAD", None, 2)]
    calls.call_once(df, ["text"], service, record)
    assert _sent(log) == ["", "a", "b", "bad", "bad"]
    calls.call_once(df.limit(1), ["text"], service, record, kind="other")
    assert len(_sent(log)) == 6


def test_a_failed_run_keeps_its_answers(spark, scratch):
    """The service takes down its task at the last request; the next run sends only what has no answer."""
    log, record = f"{scratch}/log", f"{scratch}/record"
    os.makedirs(log)
    df = spark.range(12).selectExpr("cast(id as string) id")

    def deadly(number):
        _log(log, number)
        if len(os.listdir(log)) == 12:
            raise SystemExit("the machine is gone")
        return number

    with pytest.raises(Exception):
        calls.call_once(df, ["id"], deadly, record, bucket=1, partitions=1)
    answered = calls.recorded(spark, record).count()
    assert 6 < answered < 12  # all but the last bucket
    done = calls.call_once(df, ["id"], lambda n: (_log(log, n), n)[1], record, bucket=1, partitions=1)
    assert done.count() == 12 and len(_sent(log)) == 12 + 12 - answered


def test_batch_extract(spark, scratch):
    rows = [("D1", "d1.pdf", "data:x"), ("D2", "d2.pdf", "data:yy"), ("D3", None, None)]
    df = spark.createDataFrame(rows, "document_id string, file_name string, data_uri string")
    got = extraction.batch_extract(df, lambda doc, name, uri: {"raw_text": name.upper(), "input_tokens": len(uri)},
                                   f"{scratch}/record").collect()
    assert sorted(map(tuple, got), key=str) == [
        ("D1", "d1.pdf", "D1.PDF", 6, None, None), ("D2", "d2.pdf", "D2.PDF", 7, None, None),
        ("D3", None, None, None, None, "AttributeError: 'NoneType' object has no attribute 'upper'")]


def test_requests_state_the_size_of_the_context(spark):
    cu, pu = customers(spark), products(spark)
    files = spark.createDataFrame([("D1", "d1.pdf", b"%PDF" * 30)], "document_id string, file_name string, content binary")
    size = sum(len(r["context"]) for r in extraction.master_context(cu, pu).collect())
    got = extraction.model_requests(files, cu, pu).first()
    assert got["context_chars"] == size and got["data_uri"] == "data:application/pdf;base64," + base64.b64encode(
        b"%PDF" * 30).decode()
    assert extraction.model_requests(files, cu.limit(0), pu.limit(1)).first()["context_chars"] < size


def test_requests_are_built_once(spark, scratch):
    # Made up: file contents that differ each time they are computed.
    requests = spark.range(3).select(F.col("id").cast("string").alias("document_id"), F.lit("a.pdf").alias("file_name"),
                                     F.expr("uuid()").alias("data_uri"))
    seen = {"raw_text": "read", "input_tokens": 1, "output_tokens": 1}
    rows = extraction.batch_extract(requests, lambda document, name, uri: seen, f"file:{scratch}/record").collect()
    assert sorted((r["document_id"], r["raw_text"]) for r in rows) == [("0", "read"), ("1", "read"), ("2", "read")]
