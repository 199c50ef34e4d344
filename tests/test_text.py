"""Trimming, blanks and code fences; the texts are made up for the tests."""

from pyspark.sql import functions as F

from orderlake.functions.text import is_blank, strip_ws
from orderlake.operators.responses import clean_text


def test_white_space(spark):
    texts = [None, "", " \t\r\n", " a b\n", " ", "\x0b", "\r\na\t"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select(
        "i", strip_ws(F.col("t")).alias("s"), is_blank(F.col("t")).alias("b")).orderBy("i").collect()
    assert [r["s"] for r in rows] == [t if t is None else t.strip(" \t\r\n") for t in texts]
    assert [r["b"] for r in rows] == [True, True, True, False, False, True, False]


def test_code_fences(spark):
    texts = {" ```json\n{}\n``` tail": "{}", "```{}": "{}", "````a```": "`a", "```JSON {}```": "JSON {}", "x```": "x```", "``````": ""}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", clean_text(F.col("t")).alias("c")).collect()
    assert {r["t"]: r["c"] for r in rows} == texts
