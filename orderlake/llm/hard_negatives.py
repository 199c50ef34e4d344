"""Hard negatives: for an anchor and a row like it, rows of other labels that come close.

Every anchor is scored against all rows, tile by tile, and only the rows that can end up in
the result leave their tile. They are shuffled by anchor and sorted by falling score, so that
one pass per task meets each positive before its negatives: a positive opens a window of
scores, and the negatives that follow fill it. No task ever holds the rows of an anchor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import cut_lineage

POSITIVES = 5
NEGATIVES = 10
#: Share of the positive's score that a negative must have, in percent.
LOWEST, HIGHEST = 30, 90
#: Vector components are compared in steps of 1 / SCALE.
SCALE = 256
#: Scores beyond this count as this.
LIMIT = 1 << 48
#: Rows, or anchors, that one tile holds on average.
TILE = 8192
#: Anchors of a tile that are scored together.
CHUNK = 256

PAIR = "anchor_id long, score long, id long"


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones end in zeros."""
    sizes = vectors.combine_chunks().value_lengths().to_numpy()
    out = np.zeros((len(sizes), sizes.max(initial=0)))
    flat = np.concatenate([c.flatten().to_numpy() for c in vectors.chunks] or [np.zeros(0)])
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(flat.astype(np.float64) * SCALE)
    return out


def highest(scores: np.ndarray, allowed: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Line and column of the ``n`` highest allowed scores of each line; of equal ones the first."""
    width, none = scores.shape[1], np.iinfo(np.int64).min
    # Score and column in one number: no two are equal.
    keys = np.where(allowed, scores * width - np.arange(width), none)
    if n < width:
        keys = np.partition(keys, width - n, axis=1)[:, width - n:]
    line, at = np.nonzero(keys != none)
    return line, -keys[line, at] % width


def scored_tiles(rows: DataFrame, anchors: DataFrame, choose) -> DataFrame:
    """Score all ``rows`` against all ``anchors``, and keep the pairs that ``choose`` takes.

    Both are dealt to tiles by a hash of their ids, and each pair of tiles meets in one task.
    ``choose(scores, rows, anchors)`` yields lines (anchors) and columns (rows) of the scores;
    rows come by id.
    """
    n_rows, n_anchors = (max(1, math.ceil(df.count() / TILE)) for df in (rows, anchors))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    rows = rows.select("*", own(n_rows).alias("row_tile"), every(n_anchors).alias("anchor_tile"))
    anchors = anchors.select("*", own(n_anchors).alias("anchor_tile"), every(n_rows).alias("row_tile"))

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        left = left.sort_by("id")
        vectors, ids = matrix(left["vector"]), left["id"].to_numpy()
        found = [np.zeros((3, 0), dtype=np.int64)]
        for at in range(0, len(right) if len(left) else 0, CHUNK):
            part = right.slice(at, CHUNK)
            asked = matrix(part["vector"])
            width = min(vectors.shape[1], asked.shape[1])
            scores = (asked[:, :width] @ vectors[:, :width].T).clip(-LIMIT, LIMIT).astype(np.int64)
            for line, column in choose(scores, left, part):
                found.append(np.stack([part["id"].to_numpy()[line], scores[line, column], ids[column]]))
        return pa.table(dict(zip(("anchor_id", "score", "id"), np.concatenate(found, axis=1))))

    tiles = ["row_tile", "anchor_tile"]
    return rows.groupBy(*tiles).cogroup(anchors.groupBy(*tiles)).applyInArrow(score, PAIR)


def nearest_of_label(rows: DataFrame, anchors: DataFrame, n: int) -> DataFrame:
    """The ``n`` other rows of each anchor's own label that score highest, of equal ones those of smaller id."""
    def choose(scores: np.ndarray, left: pa.Table, right: pa.Table):
        same = right["label"].to_numpy()[:, None] == left["label"].to_numpy()
        yield highest(scores, same & (right["id"].to_numpy()[:, None] != left["id"].to_numpy()), n)

    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id"))
    return scored_tiles(rows, anchors, choose).withColumn("place", place).filter(F.col("place") <= n).drop("place")


def candidates(rows: DataFrame, anchors: DataFrame, positives: DataFrame, n: int, lowest: int, highest_: int) -> DataFrame:
    """Of each tile and window the ``n`` first rows of other labels: none beyond them can be in the result."""
    windows = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("score").alias("windows"))

    def choose(scores: np.ndarray, left: pa.Table, right: pa.Table):
        other = right["label"].to_numpy()[:, None] != left["label"].to_numpy()
        asked = right["windows"].to_pylist()
        taken = np.zeros(scores.shape, dtype=bool)
        for i in range(max(map(len, asked), default=0)):
            lines = np.array([k for k, w in enumerate(asked) if len(w) > i])
            score = np.array([asked[k][i] for k in lines])[:, None]
            part = scores[lines]
            fits = other[lines] & (part * 100 >= score * lowest) & (part * 100 <= score * highest_)
            line, column = highest(part, fits, n)
            taken[lines[line], column] = True
        yield np.nonzero(taken)

    return scored_tiles(rows, anchors.join(windows, "id"), choose)


def fill_windows(pairs: DataFrame, n: int, lowest: int, highest_: int) -> DataFrame:
    """Deal the negatives of each anchor to the windows that its positives open.

    Of equal scores the positives come first, as a score of 0 is in its own window.
    """
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            out = []
            for anchor_id, score, positive, row_id in zip(*(column.to_pylist() for column in batch.columns)):
                if anchor_id != anchor:
                    anchor, windows = anchor_id, []
                if positive:
                    windows.append([row_id, score, 0])
                    continue
                for window in windows:
                    positive_id, at, filled = window
                    if filled < n and at * lowest <= score * 100 <= at * highest_:
                        window[2] += 1
                        out.append((anchor_id, positive_id, filled + 1, row_id, at, score))
            columns = zip(*out) if out else [[]] * len(names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if name == "rank" else pa.int64()) for name, c in zip(names, columns)], names)

    keys = pairs.select("anchor_id", "score", "positive", "id").repartition("anchor_id").sortWithinPartitions(
        "anchor_id", F.desc("score"), F.desc("positive"), "id")
    return keys.mapInArrow(stream, "anchor_id long, positive_id long, rank int, negative_id long, "
                                   "positive_score long, negative_score long")


def mine_negatives(df: DataFrame, is_anchor: Column, id: str = "vec_id", label: str = "label",
                   vector: str = "embedding", positives: int = POSITIVES, negatives: int = NEGATIVES,
                   lowest: int = LOWEST, highest: int = HIGHEST) -> DataFrame:
    """Hard negatives of the rows that ``is_anchor`` selects.

    Scores are inner products of the vectors in steps of 1 / ``SCALE``. An anchor's positives
    are the ``positives`` other rows of its label that score highest. Each of them gets the
    first ``negatives`` rows of other labels whose score is between ``lowest`` and ``highest``
    (at most 100) percent of its own. Of equal scores the smaller id comes first. Anchors
    without positives, and positives without negatives, have no rows.

    Rows without id, label or vector, and vectors with a null, infinite or undefined component
    take no part. Of vectors of different lengths, the components that both have are compared.
    Repeated rows each count as partners; of anchors that share an id, the one with the
    greatest label and vector is mined. Other columns are ignored, whatever their names.
    """
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    chosen = F.coalesce(is_anchor, F.lit(False))
    valid = df.filter(F.col(id).isNotNull() & F.col(label).isNotNull() & finite).select(
        F.col(id).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"),
        chosen.alias("chosen"))
    rows = valid.drop("chosen")
    anchors = cut_lineage(valid.filter("chosen").groupBy("id").agg(F.max(F.struct("label", "vector")).alias("row")).select(
        "id", "row.label", "row.vector"), "anchors")
    near = cut_lineage(nearest_of_label(rows, anchors, positives), "positives")
    far = candidates(rows, anchors, near, negatives, lowest, highest)
    pairs = near.withColumn("positive", F.lit(True)).unionByName(far.withColumn("positive", F.lit(False)))
    return fill_windows(pairs, negatives, lowest, highest)
