"""Token counts, periodic runs and hard negatives against brute-force versions.

All texts and vectors are made up for the tests.
"""

import math
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlake.llm import hard_negatives, queries, repeats, token_counts

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder")
TEXTS = ["Good day, <|endoftext|> said the fox.", "x", "", None, " \n\t ", "straße ñandú 漢字 🙂", "x", "la " * 5000]


def all_runs(words, min_copies=4, min_words=6):
    """Every run, by trying all stretches of equal words at all lags."""
    found = set()
    for period in range(1, len(words) // min_copies + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            run = words[i:j + period]
            smallest = next((p for p in range(1, period) if run[p:] == run[:-p]), period)
            if j > i and len(run) >= max(min_words, min_copies * period) and smallest == period:
                found.add((i, len(run), period))
            i = j + 1 if j == i else j
    return sorted(found)


def noisy_texts(n):
    rng = random.Random(5)
    for _ in range(n):
        words = []
        while len(words) < rng.choice([5, 30, 150]):
            phrase = [str(rng.randrange(rng.choice([1, 2, 5]))).encode() for _ in range(rng.randrange(1, 25))]
            words += (phrase * 7)[:rng.randrange(1, 7 * len(phrase))]
        yield words


def test_runs_equal_brute_force():
    for words in noisy_texts(800):
        assert repeats.find_runs(words) == all_runs(words)
        assert repeats.find_runs(words, 3, 3) == all_runs(words, 3, 3)


def test_very_long_texts():
    assert repeats.find_runs([b"a", b"b"] * 100_000) == [(0, 200_000, 2)]
    assert repeats.find_runs([str(i % 5000).encode() for i in range(19_999)]) == []


def test_collapsed_texts(spark):
    rows = [("the end. " * 5 + "Really.", 1, "mine"), ("no  repeats\there", 2, "x"), (None, 3, None), ("", None, None),
            ("é " * 6, 5, None), ("é " * 6, 5, None), ("é " * 5, 6, None)]
    df = spark.createDataFrame(rows, "text string, id int, Runs string")
    got = repeats.collapse_runs(df)
    assert got.columns == ["text", "id", "n_words", "runs", "collapsed"]
    assert [(r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in got.collect()] == [
        (11, [(0, 10, 2)], "the end. Really."), (3, [], "no repeats here"), (0, [], ""), (0, [], ""),
        (6, [(0, 6, 1)], "é"), (6, [(0, 6, 1)], "é"), (5, [], "é é é é é")]
    assert repeats.collapse_runs(df.limit(0)).count() == 0
    digest = queries.repeat_digests(df.filter("id = 1").select(F.col("id").alias("doc_id"), "text")).first()
    assert (digest.n_runs, digest.start, digest.length, digest.period, digest.exponent_milli) == (1, 0, 10, 2, 5000)


@needs_tokenizers
def test_counts_equal_the_library(spark, scratch):
    df = spark.createDataFrame([(t, i, "own") for i, t in enumerate(TEXTS)], "text string, id int, n_tokens string")
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    expected = {i: len(plain.encode(t or "", add_special_tokens=False)) for i, t in enumerate(TEXTS)}
    got = token_counts.count_tokens(df, path, f"{scratch}/cache")
    assert got.columns == ["text", "id", "n_tokens"]
    assert {r["id"]: r["n_tokens"] for r in got.collect()} == expected
    pieces = token_counts.count_tokens(df, os.path.join(TOKENIZERS, "piece_bpe_32k.model"), f"{scratch}/cache")
    assert {r["id"]: r["n_tokens"] for r in pieces.collect()} != expected
    assert {r["id"]: r["n_tokens"] for r in got.collect()} == expected  # one cache, two tokenizers
    assert token_counts.count_tokens(df.limit(0), path, f"{scratch}/cache").count() == 0


@needs_tokenizers
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counting_by_word_changes_nothing(monkeypatch, name):
    rng = random.Random(4)
    parts = [" ", "  ", "\n", "\t", "'s", " 's", "don't", "a", "Zürich", "é", "12", "3.5", "!", "...", "<|endoftext|>", "漢字",
             "\u00a0", "\u0085", "\x1c", "\u200b", "🙂", "_", "the", "house"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)]
    path = os.path.join(TOKENIZERS, name)
    plain = Tokenizer.from_file(path)
    with open(path, "rb") as file:
        count = token_counts.load_counter("tokenizers", file.read())
    monkeypatch.setattr(token_counts, "KNOWN_WORDS", 500)
    expected = [len(plain.encode(t, add_special_tokens=False)) for t in texts]
    assert [n for at in range(0, 3000, 100) for n in count(texts[at:at + 100])] == expected


@needs_tokenizers
@pytest.mark.parametrize("sent", [0, 1000])
def test_only_new_texts_are_encoded(spark, scratch, monkeypatch, sent):
    encoded, encode = [], token_counts.encode

    def watched(texts, *rest):
        encoded.append(sorted(r.content for r in texts.collect()))
        return encode(texts, *rest)

    monkeypatch.setattr(token_counts, "encode", watched)
    monkeypatch.setattr(token_counts, "SENT_DIGESTS", sent)
    frame = lambda texts: spark.createDataFrame([(t,) for t in texts], "text string")
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    count = lambda texts: token_counts.count_tokens(frame(texts), path, f"{scratch}/cache", normalise=F.lower).count()
    assert [count(["a", "A", "b", None]), count(["a", "c", "C", "b", ""]), count(["c"])] == [4, 5, 1]
    assert encoded == [["", "a", "b"], ["c"], []]


def mined(rows, n_positives=5, n_negatives=10):
    """Hard negatives by sorting all partners of each anchor."""
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
            if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, label, v in rows:
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in rows if i != a)
        for p_score, p, _ in [s for s in scored if s[2] == label][:n_positives]:
            fits = [s for s in scored if s[2] != label and -30 * p_score <= -100 * s[0] <= -90 * p_score][:n_negatives]
            out += [(a, p, k + 1, i, -p_score, -s) for k, (s, i, _) in enumerate(fits)]
    return sorted(out)


@pytest.mark.parametrize("tile", [16, 8192])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, tile):
    rng = random.Random(2)
    monkeypatch.setattr(hard_negatives, "TILE", tile)
    monkeypatch.setattr(hard_negatives, "CHUNK", 3)
    # Few different components, so that many scores are equal, some zero or below.
    rows = [(i, rng.randrange(3), [rng.choice([-0.5, 0.0, 0.25, 0.5]) for _ in range(4)]) for i in range(150)]
    rows += [(200, None, [0.5] * 4), (210, 1, None), (220, 1, [0.5, None, 0.5, 0.5]), (230, 2, [0.5, math.nan, 0.5, 0.5]),
             (240, 0, [math.inf] * 4), (250, 0, [0.5, 0.5]), (260, 1, []), (270, 9, [0.5] * 4), (280, 1, [0.0] * 4)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<float>, score string")
    got = hard_negatives.mine_negatives(df, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == mined(rows)
    assert hard_negatives.mine_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives.mine_negatives(df, F.lit(None).cast("boolean")).count() == 0


def test_repeated_rows_each_count(spark):
    rows = [(10, 0, [1.0]), (10, 0, [1.0]), (1, 0, [1.0]), (2, 1, [0.5]), (2, 1, [0.5])]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    got = hard_negatives.mine_negatives(df, F.col("vec_id") == 10).collect()
    assert [(r.positive_id, r["rank"], r.negative_id) for r in got] == [(1, 1, 2), (1, 2, 2)]
