"""Periodic runs: stretches where a text says the same words over and over.

Stuck generators and broken exports repeat a phrase many times in a row. A run is a stretch
of words that goes through the same period at least ``MIN_COPIES`` times, in the same order.
Every word of such a run occurs as often, so a word that is too rare can't be in one: it
splits the text, the parts are counted again, and so on until nothing splits. What is left
is compared with itself at every lag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.frames import free_name

MIN_COPIES = 4
MIN_WORDS = 6
#: Places per period at which a lag is tried before it is compared word by word.
TRIES = 8
RUN_TYPE = "array<struct<start:long,length:long,period:long>>"


def frequent_segments(codes: np.ndarray, min_copies: int, min_words: int) -> list[tuple[int, int]]:
    """Stretches of at least ``min_words`` in which every word occurs ``min_copies`` times or more."""
    stable, open_ = [], [(0, len(codes))]
    while open_:
        start, end = open_.pop()
        if end - start < min_words:
            continue
        _, word, count = np.unique(codes[start:end], return_inverse=True, return_counts=True)
        rare = np.flatnonzero(count[word] < min_copies)
        if not len(rare):
            stable.append((start, end))
            continue
        cuts = start + np.concatenate(([-1], rare, [end - start]))
        open_ += [(cuts[i] + 1, cuts[i + 1]) for i in np.flatnonzero(np.diff(cuts) > min_words)]
    return stable


def stretches(same: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Where at least ``least`` values in a row are true, as (start, end)."""
    breaks = np.flatnonzero(np.concatenate(([True], ~same, [True])))
    return [(breaks[i], breaks[i + 1] - 1) for i in np.flatnonzero(np.diff(breaks) > least)]


def scan_lags(codes: np.ndarray, min_copies: int, min_words: int) -> list[tuple[int, int, int]]:
    """All runs of a segment, as (start, length, period).

    Each lag is first tried at a few places per period. A run agrees at all of those that it
    holds, so only the surroundings of such places are compared in full, and a segment of n
    words costs about n log n.
    """
    n, runs = len(codes), {}
    cover = np.full(n, -1)  # the run last found at each word
    by_number = []
    for period in range(1, n // min_copies + 1):
        equal = max(min_words, min_copies * period) - period
        step = max(1, period // TRIES)
        for first, last in stretches(codes[:n - period:step] == codes[period::step], equal // step):
            known = cover[first * step]
            if known >= 0:
                start, length, shorter = by_number[known]
                # Within a run, a multiple of its period finds only the run itself.
                if period % shorter == 0 and (last - 1) * step + period < start + length:
                    continue
            low, high = max(0, (first - 1) * step), min(n - period, last * step + 1)
            for a, b in stretches(codes[low:high] == codes[low + period:high + period], equal):
                run = (low + a, b - a + period)
                if run not in runs:  # else its smallest period is shorter
                    runs[run] = period
                    cover[run[0]:run[0] + run[1]] = len(by_number)
                    by_number.append((*run, period))
    return by_number


def find_runs(words: list[bytes], min_copies: int = MIN_COPIES, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """Every run of a list of words as (start, length, period), by start and then period."""
    number: dict[bytes, int] = {}
    codes = np.fromiter((number.setdefault(w, len(number)) for w in words), dtype=np.int64, count=len(words))
    return sorted((int(start + at), int(length), period) for start, end in frequent_segments(codes, min_copies, min_words)
                  for at, length, period in scan_lags(codes[start:end], min_copies, min_words))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without the repeats: of each run only the first period stays."""
    if not runs:
        return b" ".join(words)
    kept = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return b" ".join(words[i] for i in np.flatnonzero(kept))


def collapse_runs(df: DataFrame, text: str = "text", min_copies: int = MIN_COPIES,
                  min_words: int = MIN_WORDS) -> DataFrame:
    """Add ``n_words``, the ``runs`` of each text, and ``collapsed``, its words without the repeats.

    Words are separated by white space and compared as they are. A run has ``min_copies``
    periods and ``min_words`` words or more, its smallest period is given, and it can't be
    extended. Runs may overlap. Null and blank texts have no words, no runs and an empty
    ``collapsed``. Repeated rows are treated alike; own columns named like the new ones are
    replaced.
    """
    @F.arrow_udf(f"struct<n_words:long,runs:{RUN_TYPE},collapsed:string>")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for texts in batches:
            sizes, found, short = [], [], []
            for value in texts:
                words = (value.as_py() or b"").split()
                runs = find_runs(words, min_copies, min_words)
                sizes.append(len(words))
                found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                short.append(collapse(words, runs).decode("utf-8", "replace"))
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(found, run_type), pa.array(short, pa.string())],
                ["n_words", "runs", "collapsed"])

    new = ["n_words", "runs", "collapsed"]
    found = free_name(df, "found")
    own = [F.col(f"`{c}`") for c in df.columns if c.lower() not in new]
    return df.withColumn(found, of(F.col(text).cast("binary"))).select(*own, *[F.col(found)[c].alias(c) for c in new])
