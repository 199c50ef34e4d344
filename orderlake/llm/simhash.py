"""Near-duplicate detection by SimHash with a Gray-order hierarchical index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.components import connected_components
from orderlake.llm.frames import free_name
from orderlake.session import cut_lineage

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Bits by which each level of the index splits a node.
LEVEL_BITS = 8
#: Node pairs that are looked at together.
PAIR_CHUNK = 1 << 21


def fingerprint(text: bytes | None, n: int = SHINGLE_WORDS) -> int:
    """Each bit is 1 if it is set in over half of the hashes of the n-word shingles.

    A-Z are lower-cased; repeated shingles count each time. A text of fewer words is
    one shingle, and a text without words has fingerprint 0.
    """
    w = (text or b"").lower().split()
    if not w:
        return 0
    digest = xxhash.xxh64_intdigest
    shingles = zip(*(w[i:] for i in range(n))) if len(w) >= n else [w]
    hashes = np.array([digest(b" ".join(s), HASH_SEED) for s in shingles], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at:at + (1 << 16)]
        counts += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(df: DataFrame, text: str, out: str, shingle_words: int) -> DataFrame:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(found.view(np.int64))

    return df.withColumn(out, of(F.col(text).cast("binary")))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of 64-bit codes in the reflected Gray order, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _expand(start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each i, ``count[i]`` numbers from ``start[i]``, and i for each of them."""
    owner = np.repeat(np.arange(len(count)), count)
    first = np.cumsum(count) - count
    return np.arange(len(owner)) - first[owner] + start[owner], owner


class GrayIndex:
    """Fingerprints under their upper nodes, in Gray order.

    Level 0 has a node for each group (fingerprints that share the bits of one mask).
    Each further level splits a node by the next ``LEVEL_BITS`` leading bits; as the
    rows are in Gray order, the members of every node are neighbours.
    """

    def __init__(self, groups: np.ndarray, codes: np.ndarray):
        order = np.lexsort((gray_rank(codes), groups))
        groups, self.codes = groups[order], codes[order]
        self.starts, self.bits = [], []
        new = np.ones(len(codes), dtype=bool)
        new[1:] = groups[1:] != groups[:-1]
        for shift in range(64, -1, -LEVEL_BITS):
            if shift < 64:
                head = self.codes >> np.uint64(shift)
                new[1:] |= head[1:] != head[:-1]
            self.starts.append(np.append(np.flatnonzero(new), len(codes)))

    def links(self, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of member positions that differ in at most ``max_bits`` bits.

        Goes down pairs of nodes, adding up the bits in which they differ, and drops a
        pair, with all that stands below it, once there are too many.
        """
        roots = np.flatnonzero(np.diff(self.starts[0]) > 1)
        todo = [(0, roots, roots, np.zeros(len(roots), dtype=np.uint8))]
        while todo:
            level, a, b, far = todo.pop()
            if level == len(self.starts) - 1:
                yield self.starts[level][a], self.starts[level][b]
                continue
            below = np.searchsorted(self.starts[level + 1], self.starts[level])
            n_a, n_b = below[a + 1] - below[a], below[b + 1] - below[b]
            ends = np.cumsum(n_a * n_b)
            cuts = np.unique(np.searchsorted(ends, np.arange(PAIR_CHUNK, ends[-1], PAIR_CHUNK))) if len(ends) else []
            for part in np.split(np.arange(len(a)), cuts):
                if not len(part):
                    continue
                left, i = _expand(below[a[part]], n_a[part])
                right, j = _expand(below[b[part]][i], n_b[part][i])
                left, pair = left[j], part[i[j]]
                shift = np.uint64(64 - LEVEL_BITS * (level + 1))
                codes, at = self.codes, self.starts[level + 1]
                differ = ((codes[at[left]] ^ codes[at[right]]) >> shift) & np.uint64((1 << LEVEL_BITS) - 1)
                sum_far = far[pair] + np.bitwise_count(differ)
                keep = (sum_far <= max_bits) & ((a[pair] != b[pair]) | (left <= right))
                if level + 1 == len(self.starts) - 1:
                    keep &= left != right
                if keep.any():
                    todo.append((level + 1, left[keep], right[keep], sum_far[keep]))


def _forest(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of n members, the smallest member that the pairs connect it with.

    Between steps every label is a root. Only roots get a new label, and all their members
    follow, so what earlier pairs connected stays together.
    """
    label = np.arange(n)
    for a, b in pairs:
        while True:
            x, y = label[a], label[b]
            apart = x != y
            if not apart.any():
                break
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(label, label[label]):
                label = label[label]
    return label


def bit_segments(n: int) -> list[tuple[int, int]]:
    """The 64 bits in n nearly equal parts, as (first bit, number of bits)."""
    edges = [64 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def linked_codes(classes: DataFrame, code: str, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct codes within ``max_bits`` of each other.

    Codes that close agree in all but ``max_bits`` of their bit segments. So each set of
    the other segments is a mask, and codes with equal masked bits form an upper node
    of the index. There are as many segments as it takes for nodes to stay small
    on average. A node's own links only need to connect what is close: one link per
    member to the smallest member that it is connected with, not every pair.
    """
    n = classes.count()
    parts = max_bits + 2
    while parts < 12 and n / 2 ** (64 * (parts - max_bits) / parts) > 16:
        parts += 1
    segments = bit_segments(parts)
    masks = [sum(((1 << width) - 1) << first for first, width in chosen)
             for chosen in combinations(segments, parts - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    nodes = classes.select(F.col(code).alias("code"), F.posexplode(F.array(
        *[F.col(code).bitwiseAND(F.lit(m)) for m in signed])).alias("mask", "bits"))
    node = F.xxhash64("mask", "bits").alias("node")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [b for b in batches if b.num_rows]
        if not tables:
            return
        table = pa.Table.from_batches(tables)
        groups, codes = (table[c].to_numpy() for c in ("node", "code"))
        # Most nodes have one member and no links.
        order = np.argsort(groups, kind="stable")
        groups, codes = groups[order], codes[order]
        same = groups[1:] == groups[:-1]
        shared = np.append(same, False) | np.append(False, same)
        index = GrayIndex(groups[shared], codes[shared].view(np.uint64))
        label = _forest(len(index.codes), index.links(max_bits))
        found = np.flatnonzero(label != np.arange(len(label)))
        a, b = index.codes[found].view(np.int64), index.codes[label[found]].view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    spread = nodes.select(node, "code").repartition(max(
        int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions")), n * len(masks) // 4_000_000), "node")
    return spread.mapInArrow(search, "a long, b long")


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", *,
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``key``, ``simhash`` and ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest key reachable over links. Texts with equal
    fingerprints are one class from the start, so exact copies cost one row each and no
    pairs. Null, empty and blank texts have fingerprint 0 and are linked like any other.
    An empty table gives an empty one.
    """
    marked = cut_lineage(with_fingerprint(df.select(
        F.col(key).alias("key"), F.col(text).alias("text")), "text", "code", shingle_words).select(
        "key", "code"), "fingerprints")
    classes = cut_lineage(marked.groupBy("code").agg(F.min("key").alias("class")), "classes")
    links = linked_codes(classes, "code", max_bits)
    name = lambda side: classes.select(F.col("code").alias(side), F.col("class").alias(f"class_{side}"))
    pairs = links.join(name("a"), "a").join(name("b"), "b").select("class_a", "class_b")
    component = connected_components(pairs)
    named = classes.join(component, classes["class"] == component["node"], "left").select(
        "code", F.coalesce("component", "class").alias("component_id"))
    return marked.join(named, "code").select(
        F.col("key").alias(key), F.col("code").alias("simhash"), "component_id")


def drop_near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", **how) -> DataFrame:
    """Keep one document of each group: the one with the smallest key, null keys last.

    Rows with equal or null keys are told apart by their text. Of rows equal in both, one
    stays. ``df`` is read more than once.
    """
    row = free_name(df, "row")
    told_apart = df.withColumn(row, F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"),
                                             F.xxhash64(text).alias("text")))
    marked = near_duplicates(told_apart, row, text, **how)
    first = cut_lineage(marked.filter(F.col(row) == F.col("component_id")).groupBy(row).agg(
        F.count(F.lit(1)).alias("n")), "kept-documents")
    alone, repeated = (told_apart.join(first.filter(n).select(row), row, "left_semi") for n in ("n = 1", "n > 1"))
    return alone.unionByName(repeated.dropDuplicates([row])).select(df.columns)
