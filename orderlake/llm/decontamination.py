"""Benchmark decontamination: which benchmark passages documents contain.

A set join of shingles. A benchmark window can only occur where all its shingles do, so
documents are first reduced to stretches whose shingles may all come from the benchmark.
Different stretches are few, however many documents copy them, and are joined with the
windows on each window's rarest shingle; then the words are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.session import cut_lineage

WINDOW_WORDS = 10
#: Words of a shingle; shorter windows are one shingle.
SHINGLE_WORDS = 5
#: The filter of benchmark shingles has 2 to this power bits (8 MB), whatever the benchmark's size.
FILTER_BITS = 26
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z are lower-cased.
TO_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def tokens(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TO_WORDS).split()


def item_windows(text: bytes | None) -> list[list[bytes]]:
    """All runs of ``WINDOW_WORDS`` words; a shorter text is one window, one without words has none."""
    w = tokens(text)
    return [w[i:i + WINDOW_WORDS] for i in range(max(1, len(w) - WINDOW_WORDS + 1))] if w else []


def shingle_hashes(w: list[bytes], n: int) -> np.ndarray:
    """A 64-bit hash of each run of n words."""
    codes = np.fromiter(map(crc32, w), dtype=np.uint64, count=len(w))
    count = max(len(w) - n + 1, 0)
    h = np.full(count, n, dtype=np.uint64)
    for i in range(n):
        h = (h ^ codes[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(32)
    return h


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (excluded) of the runs of true values."""
    edges = np.diff(np.concatenate(([0], flags.astype(np.int8), [0])))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


class ShingleFilter:
    """Which shingles may be in the benchmark: all that are, and few others.

    ``shortest`` has the length of the shortest window for each length of its shingles.
    """

    def __init__(self, windows: DataFrame):
        self.log2 = FILTER_BITS
        bit = F.shiftrightunsigned("hash", 64 - self.log2) + 1
        found = windows.select(F.explode("hashes").alias("hash")).select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()
        self.bits = np.zeros(max(1 << self.log2 >> 3, 4096), dtype=np.uint8)
        for r in found:
            self.bits[(r.part - 1) * 4096:r.part * 4096] = np.frombuffer(r.bits, dtype=np.uint8)
        words = F.size(F.split("window", " "))
        self.shortest = {r.n: r.shortest for r in windows.groupBy(
            F.least(words, F.lit(SHINGLE_WORDS)).alias("n")).agg(F.min(words).alias("shortest")).collect()}

    def may_have(self, hashes: np.ndarray) -> np.ndarray:
        bit = hashes >> np.uint64(64 - self.log2)
        return (self.bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def stretches(self, w: list[bytes]) -> Iterator[tuple[int, int]]:
        """Runs of words outside which no window can occur."""
        change = np.zeros(len(w) + 1, dtype=np.int64)
        for n, shortest in self.shortest.items():
            start, end = runs(self.may_have(shingle_hashes(w, n)))
            long = end - start > shortest - n
            np.add.at(change, start[long], 1)
            np.add.at(change, end[long] + n - 1, -1)
        return zip(*(x.tolist() for x in runs(np.cumsum(change[:-1]) > 0)))


def benchmark_windows(benchmark: DataFrame, item: str, text: str) -> DataFrame:
    """Each item's different windows: ``item``, ``window`` (its words) and the ``hashes`` of its shingles."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, value in zip(*batch.columns):
                different = {b" ".join(w): w for w in item_windows(value.as_py())}
                hashes = [shingle_hashes(w, min(len(w), SHINGLE_WORDS)).view(np.int64) for w in different.values()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name.as_py()] * len(different), pa.string()),
                     pa.array([x.decode() for x in different], pa.string()), pa.array(hashes, pa.list_(pa.int64()))],
                    names=["item", "window", "hashes"])

    return benchmark.select(F.col(item).cast("string"), F.col(text).cast("binary")).mapInArrow(
        cut, "item string, window string, hashes array<long>")


def document_stretches(df: DataFrame, key: str, text: str, known: ShingleFilter) -> DataFrame:
    """``key``, ``n_words`` and ``stretches``: different stretches (``words``) with the places where they start."""
    kind = df.schema[key].dataType.simpleString()
    stretch = pa.struct([("words", pa.string()), ("starts", pa.list_(pa.int32()))])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, found = [], []
            for value in batch.column(1):
                w, starts = tokens(value.as_py()), {}
                for a, b in known.stretches(w):
                    starts.setdefault(b" ".join(w[a:b]).decode(), []).append(a)
                n_words.append(len(w))
                found.append([{"words": x, "starts": at} for x, at in starts.items()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(found, pa.list_(stretch))],
                names=["key", "n_words", "stretches"])

    return df.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text")).mapInArrow(
        search, f"key {kind}, n_words long, stretches array<struct<words:string,starts:array<int>>>")


def shingle_places(stretches: DataFrame, known: ShingleFilter) -> DataFrame:
    """Each shingle of the stretches that may be in the benchmark, with the words around it.

    ``around`` has all words of the windows that the shingle can be part of; ``before`` of them
    stand before it, and ``at`` is its place in the stretch.
    """

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, value, docs in zip(*(batch[c] for c in ("stretch", "words", "docs"))):
                w = value.as_py().split(" ")
                data = [x.encode() for x in w]
                for n in known.shortest:
                    hashes = shingle_hashes(data, n)
                    at = np.flatnonzero(known.may_have(hashes))
                    before = np.minimum(at, WINDOW_WORDS - 1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), x.as_py())) for x in (number, docs)]
                        + [pa.array(hashes[at].view(np.int64)), pa.array(at, pa.int32()), pa.array(before, pa.int32()),
                           pa.array([w[a - b:a + WINDOW_WORDS] for a, b in zip(at, before)], pa.list_(pa.string()))],
                        names=["stretch", "docs", "hash", "at", "before", "around"])

    return stretches.mapInArrow(
        places, "stretch long, docs long, hash long, at int, before int, around array<string>")


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return merged


def windows_in(stretches: DataFrame, owned: DataFrame, known: ShingleFilter) -> DataFrame:
    """``stretch``, ``spans`` and ``items`` of the stretches in which windows occur.

    Shingles are ordered by how many documents hold them. All shingles of a window must
    occur for the window to occur, so one is prefix enough, and the rarest has the fewest
    candidates. The window must then fit into the stretch and match word by word.
    """
    places = cut_lineage(shingle_places(stretches, known), "shingle-places")
    frequency = places.groupBy("hash").agg(F.sum("docs").alias("n"))
    shingles = owned.dropDuplicates(["window"]).select(
        "window", F.size("hashes").alias("size"), F.posexplode("hashes").alias("place", "hash"))
    rarest = shingles.join(frequency, "hash").groupBy("window", "size").agg(
        F.count(F.lit(1)).alias("seen"), F.min(F.struct("n", "place", "hash")).alias("rare")).where(
        F.col("seen") == F.col("size")).select("window", "rare.place", "rare.hash", F.split("window", " ").alias("w"))
    first, length = F.col("before") - F.col("place"), F.size("w")
    found = places.join(rarest, "hash").where(
        F.when(first >= 0, F.slice("around", first + 1, length) == F.col("w")).otherwise(False))
    start = F.col("at") - F.col("place")
    return found.join(owned.select("window", "item"), "window").groupBy("stretch").agg(
        F.collect_set(F.struct(start.alias("start"), (start + length).alias("end"))).alias("spans"),
        F.collect_set("item").alias("items"))


def find_passages(df: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_words``, ``spans`` and ``items``.

    ``spans`` are the word ranges (``start``, ``end``, end excluded) covered by benchmark windows,
    overlapping ones merged; ``items`` the sorted ids, as strings, of the items they come from.

    Null and blank texts have no words and no windows. Repeated items count once; items without an
    id cover words, but aren't listed. Rows with equal or null keys stay apart. Either table may be empty.
    """
    owned = cut_lineage(benchmark_windows(benchmark, item, item_text), "benchmark-windows")
    known = ShingleFilter(owned)
    docs = cut_lineage(document_stretches(df, key, text, known).withColumn(
        "row", F.monotonically_increasing_id()), "stretches")
    quoted = docs.select("row", F.inline("stretches"))
    different = cut_lineage(quoted.groupBy("words").agg(F.count(F.lit(1)).alias("docs")).withColumn(
        "stretch", F.monotonically_increasing_id()), "different-stretches")
    found = windows_in(different, owned, known).join(different.select("stretch", "words"), "stretch")

    moved = F.flatten(F.transform("starts", lambda at: F.transform("spans", lambda s: F.struct(
        (s["start"] + at).alias("start"), (s["end"] + at).alias("end")))))
    union = F.udf(lambda x: merge_spans([(s.start, s.end) for s in x]), "array<struct<start:int,end:int>>")
    hits = quoted.join(found, "words").select("row", moved.alias("spans"), "items").groupBy("row").agg(
        union(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    none = lambda c: F.coalesce(c, F.array().cast(hits.schema[c].dataType)).alias(c)
    return docs.join(hits, "row", "left").select(F.col("key").alias(key), "n_words", none("spans"), none("items"))
