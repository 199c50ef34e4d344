"""Language identification by nearest centroid."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.frames import free_name

#: Hashed byte 3-grams per vector, clusters per language, and rounds of clustering.
DIMENSIONS = 4096
CENTROIDS = 4
ROUNDS = 8
#: About as many labelled texts are learned from per language, at most.
MAX_TEXTS_PER_LANGUAGE = 1000
#: A text farther from its centroid than this share of the centroid's own texts is not accepted.
ACCEPTED_SHARE = 0.995
UNKNOWN = "und"
#: ASCII characters other than letters count as blanks.
LETTERS = bytes(c if 65 <= c <= 90 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def counts(text: str | None) -> np.ndarray:
    """How often each hashed 3-gram of bytes occurs in the lower-cased text, words set apart by one blank."""
    data = b" " + b" ".join((text or "").lower().encode("utf-8", "ignore").translate(LETTERS).split()) + b" "
    total = np.zeros(DIMENSIONS, dtype=np.int64)
    for at in range(0, len(data) - 2, 1 << 20):
        a = np.frombuffer(data[at:at + (1 << 20) + 2], dtype=np.uint8).astype(np.uint32)
        code = (a[:-2] * np.uint32(0x9E3779B1) + a[1:-1] * np.uint32(0x85EBCA77) + a[2:] * np.uint32(0xC2B2AE3D))
        total += np.bincount((code ^ (code >> np.uint32(15))) % DIMENSIONS, minlength=DIMENSIONS)
    return total


def vectors(texts, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length 1 (or 0, for texts without 3-grams)."""
    x = np.stack([np.log1p(counts(t)) for t in texts]).astype(np.float32) * idf
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def cluster(x: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means, started from rows that are far apart."""
    chosen = [int(np.argmax(x @ x.mean(axis=0)))]
    while len(chosen) < min(k, len(x)):
        chosen.append(int(np.argmin((x @ x[chosen].T).max(axis=1))))
    centers = x[chosen]
    for _ in range(ROUNDS):
        nearest = (x @ centers.T).argmax(axis=1)
        centers = np.stack([x[nearest == i].mean(axis=0) if (nearest == i).any() else c
                            for i, c in enumerate(centers)])
        centers /= np.maximum(np.linalg.norm(centers, axis=1, keepdims=True), 1e-9)
    return centers


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict:
    """Centroids per language, from a bounded sample of labelled texts.

    The sample is chosen by a hash of the text, so it doesn't depend on the order of
    rows; each language gives about ``MAX_TEXTS_PER_LANGUAGE`` different texts, or all it has.
    Repeated texts count once.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.approx_count_distinct("text").alias("n")).collect()}
    if not sizes:
        return {"langs": [], "idf": np.ones(DIMENSIONS, np.float32)}
    share = F.create_map(*[F.lit(v) for name, n in sizes.items() for v in (name, min(1.0, MAX_TEXTS_PER_LANGUAGE / n))])
    rank = F.shiftrightunsigned(F.xxhash64("text"), 11) / F.lit(float(1 << 53))
    sample = rows.filter(rank < share[F.col("lang")]).dropDuplicates()

    def document_frequency(pdf: pd.DataFrame) -> pd.DataFrame:
        found = sum((counts(t) > 0).astype(np.int64) for t in pdf["text"])
        return pd.DataFrame({"n": [len(pdf)], "df": [found.tobytes()]})

    seen = sample.groupBy("lang").applyInPandas(document_frequency, "n long, df binary").collect()
    total = sum(np.frombuffer(r["df"], dtype=np.int64) for r in seen)
    idf = np.log((1 + sum(r["n"] for r in seen)) / (1 + total)).astype(np.float32) + np.float32(0.1)

    def learn(pdf: pd.DataFrame) -> pd.DataFrame:
        x = vectors(pdf.sort_values("text")["text"], idf)
        centers = cluster(x, CENTROIDS)
        near = (x @ centers.T).max(axis=1)
        return pd.DataFrame({"lang": [pdf["lang"].iloc[0]], "centers": [centers.astype(np.float32).tobytes()],
                             "least": [float(np.quantile(near, 1 - ACCEPTED_SHARE))]})

    learned = sorted(sample.groupBy("lang").applyInPandas(
        learn, "lang string, centers binary, least double").collect(), key=lambda r: r["lang"])
    centers = [np.frombuffer(r["centers"], dtype=np.float32).reshape(-1, DIMENSIONS) for r in learned]
    owner = np.repeat(np.arange(len(learned)), [len(c) for c in centers])
    return {"langs": [r["lang"] for r in learned], "least": np.array([r["least"] for r in learned]),
            "owner": owner, "centers": np.concatenate(centers), "idf": idf}


def identify(df: DataFrame, model: dict, text: str = "text") -> DataFrame:
    """Add ``nearest_lang``, ``score`` (cosine with the nearest centroid) and ``accepted``.

    ``accepted`` is false where the text is farther from the centroid than nearly all texts that
    the language was learned from. Null texts, texts without a letter, and all texts if
    nothing was learned get ``und`` and a score of 0, and aren't accepted. Input columns of these
    names are replaced.
    """
    df = df.drop("nearest_lang", "score", "accepted")
    held, found = df.sparkSession.sparkContext.broadcast(model), free_name(df, "language")

    @F.pandas_udf("struct<lang:string,score:double,accepted:boolean>")
    def nearest(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = held.value
        for series in texts:
            out = {"lang": [], "score": [], "accepted": []}
            for at in range(0, len(series), 512):
                near = vectors(series.iloc[at:at + 512], m["idf"]) @ m["centers"].T
                best = near.argmax(axis=1)
                lang, score = m["owner"][best], near[np.arange(len(best)), best].clip(0, 1)
                out["lang"] += [m["langs"][i] for i in lang]
                out["score"] += score.astype(float).tolist()
                out["accepted"] += (score >= m["least"][lang]).tolist()
            yield pd.DataFrame(out)

    readable = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)) if model["langs"] else F.lit(False)
    got = F.col(found)
    guess = nearest(F.col(text)) if model["langs"] else F.lit(None).cast(
        "struct<lang:string,score:double,accepted:boolean>")
    return df.withColumn(found, guess).select(
        *df.columns, F.when(readable, got["lang"]).otherwise(UNKNOWN).alias("nearest_lang"),
        F.when(readable, got["score"]).otherwise(0.0).alias("score"),
        (readable & F.coalesce(got["accepted"], F.lit(False))).alias("accepted"))
