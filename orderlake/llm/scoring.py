"""Scoring documents with a bigram model kept in compact tries.

The words of all documents, by hash, are dealt to parts, each with a range of words and all
that comes after them. Documents are read in blocks, and each block sends every part the
n-grams that it has there, with their counts in training documents. A part adds these up, builds
its trie of the whole corpus' training n-grams, and answers each block's n-grams from it. With the
answers a block scores its documents. So a task holds one block, or one part of the model,
however large the corpus and its vocabulary are.
"""

from __future__ import annotations

import mmap
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.session import cut_lineage

BLOCK_TOKENS = 750_000
#: Bytes of text whose n-grams one part of the model holds, about.
PART_BYTES = 16 << 20
#: How many observations the unigram estimate is worth in a bigram estimate.
PRIOR = 20.0
#: Quantised log10 probabilities: this many steps from ``LEAST`` to 0.
STEPS = (1 << 16) - 2
LEAST = -12.0
END = b"\n"  #: no word contains a line feed
HALF = np.uint64(32)
LOW = np.uint64((1 << 32) - 1)


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes, bytes of equal weight together."""
    values = np.ascontiguousarray(values)
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes, kind: str) -> np.ndarray:
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype=np.uint8)
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(raw.reshape(size, -1).T).reshape(-1).view(kind)


def pack_sorted(values: np.ndarray) -> bytes:
    return pack(np.diff(values, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, "<u8"), dtype=np.uint64)


def mapped(values: np.ndarray) -> np.ndarray:
    """A copy in mapped memory of its own, which goes back to the system with the last use."""
    if not len(values):
        return values
    memory = mmap.mmap(-1, values.nbytes)
    memory.write(np.ascontiguousarray(values).tobytes())
    return np.frombuffer(memory, values.dtype)


class EliasFano:
    """A non-decreasing sequence: low bits as they are, high bits as gaps in a bit string."""

    def __init__(self, values: np.ndarray):
        n, top = len(values), int(values[-1]) + 1 if len(values) else 1
        self.width = next((w for w in (0, 8, 16, 32) if top >> w <= 8 * max(n, 1)), 32)
        self.low = (values & np.uint64((1 << self.width) - 1)).astype(f"u{max(self.width // 8, 1)}")
        high = (values >> np.uint64(self.width)).astype(np.int64)
        bits = np.zeros(-(-(n + (int(high[-1]) if n else 0) + 2) // 64) * 64, dtype=np.uint8)
        bits[high + np.arange(n)] = 1
        self.high = np.packbits(bits, bitorder="little")
        self.zeros = np.concatenate([[0], np.cumsum(64 - bits.reshape(-1, 64).sum(axis=1, dtype=np.int64))])
        self.n = n
        self.low, self.high, self.zeros = mapped(self.low), mapped(self.high), mapped(self.zeros)

    def _bucket(self, high: np.ndarray) -> np.ndarray:
        """How many values have smaller high bits."""
        word = np.searchsorted(self.zeros, high, side="left") - 1
        word = np.clip(word, 0, len(self.zeros) - 2)
        bits = np.unpackbits(self.high.reshape(-1, 8)[word], axis=1, bitorder="little")
        rank = (high - self.zeros[word]).astype(np.int64)
        place = (np.cumsum(1 - bits, axis=1, dtype=np.int16) < rank[:, None]).sum(axis=1)
        return np.where(high == 0, 0, np.minimum(word * 64 + place + 1 - high, self.n))

    def successor(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position of the first value that is no smaller (or n), and whether it is equal."""
        at, equal = np.empty(len(wanted), dtype=np.int64), np.empty(len(wanted), dtype=bool)
        for start in range(0, len(wanted), 1 << 17):
            part = wanted[start:start + (1 << 17)]
            high = np.minimum(part >> np.uint64(self.width), self.zeros[-1] - 1).astype(np.int64)
            over = (part >> np.uint64(self.width)).astype(np.int64) > high
            low = (part & np.uint64((1 << self.width) - 1)).astype(self.low.dtype)
            a, end = self._bucket(high), self._bucket(high + 1)
            b = end.copy()
            while (a < b).any():
                middle = (a + b) // 2
                right = (a < b) & (self.low[np.minimum(middle, self.n - 1)] < low)
                a, b = np.where(right, middle + 1, a), np.where(right | (a >= b), b, middle)
            a = np.where(over, self.n, a)
            at[start:start + len(part)] = a
            equal[start:start + len(part)] = (a < end) & (self.low[np.minimum(a, self.n - 1)] == low) & ~over
        return at, equal


class Trie:
    """The words of one part of the model, and the words seen after each of them.

    A successor is stored relative to its context: the place of the context above, the word
    below. The whole level never decreases, and its high bits are the pointers that lead
    from a context to its successors.
    """

    def __init__(self, contexts: np.ndarray, pairs: np.ndarray, log_share: np.ndarray):
        self.contexts = mapped(contexts)
        self.successors = EliasFano(self._relative(pairs)[0])
        self.steps = mapped(1 + np.round((1 - log_share.clip(LEAST, 0) / LEAST) * STEPS).astype(np.uint16))

    def _relative(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs as the level stores them, and which of them have a known context."""
        wanted = (pairs >> HALF).astype(self.contexts.dtype)
        place = np.minimum(np.searchsorted(self.contexts, wanted), max(len(self.contexts) - 1, 0))
        known = self.contexts[place] == wanted if len(self.contexts) else np.zeros(len(pairs), dtype=bool)
        return place.astype(np.uint64) << HALF | pairs & LOW, known

    def look_up(self, pairs: np.ndarray) -> np.ndarray:
        """The quantised share that each pair has of its context, from 1; 0 if it was never seen."""
        if not self.successors.n:
            return np.zeros(len(pairs), dtype=np.uint16)
        relative, known = self._relative(pairs)
        at, found = self.successors.successor(relative)
        return np.where(found & known, self.steps[np.minimum(at, self.successors.n - 1)], np.uint16(0))


def share_of(steps: np.ndarray) -> np.ndarray:
    """The share that a quantised value stands for."""
    return np.where(steps > 0, 10 ** (LEAST * (1 - (steps - 1.0) / STEPS)), 0.0)


def add_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of their counts."""
    every, numbers = np.concatenate(keys), np.concatenate(counts).astype(np.int64)
    if not len(every):
        return every, numbers
    order = np.argsort(every)
    every = every[order]
    starts = np.flatnonzero(np.concatenate(([True], every[1:] != every[:-1])))
    return every[starts], np.add.reduceat(numbers[order], starts)


def read_block(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted word hashes, each token's place among them, and the number of tokens of each text."""
    numbers: dict[bytes, int] = {END: 0}
    tokens, lengths = [], []
    for text in texts:
        words = (text or b"").lower().split()
        tokens.extend([numbers.setdefault(w, len(numbers)) for w in words])
        tokens.append(0)
        lengths.append(len(words) + 1)
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in numbers], dtype=np.uint64)
    order = np.argsort(hashes)
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    return hashes[order], rank[np.array(tokens, dtype=np.int64)].astype(np.uint32), np.array(lengths)


def block_pairs(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of a block by key, the places of context and word of each, and each token's pair.

    A key is half of the context's hash, then half of the word's. The context of a text's
    first word is the end mark.
    """
    end = np.searchsorted(hashes, np.uint64(xxhash.xxh64_intdigest(END)))
    before = np.concatenate([[end], ids[:-1]]).astype(np.int64)
    keys, first, place = np.unique((hashes[before] >> HALF) << HALF | hashes[ids] >> HALF, return_index=True, return_inverse=True)
    return keys, before[first], ids[first].astype(np.int64), place


def score_documents(df: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: how probable its text is to a model of the documents where ``learn`` holds.

    A-Z are lower-cased; a text's tokens are its words and one end mark. Returns ``key``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability by smoothed word counts) and ``score`` (by the bigram model). A bigram's estimate is
    its count plus ``PRIOR`` times the word's own estimate, over the context's count plus ``PRIOR``.
    Null and blank texts are just an end mark. If nothing is learned from, all counts are 0.
    Repeated rows are learned from and scored as often as they occur.
    """
    rows = df.select(F.col(key).alias("key"), F.coalesce(learn, F.lit(False)).alias("learn"),
                     F.col(text).cast("binary").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    parts = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1

    from pyspark.sql.pandas.types import to_arrow_type
    batch_key = to_arrow_type(rows.schema["key"].dataType)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Blocks with the same rows stay apart.
        names = (f"{TaskContext.get().partitionId()}-{i}" for i in count())
        keys, texts, learned, held = [], [], [], 0

        def block() -> pa.RecordBatch:
            hashes, ids, lengths = read_block(texts)
            return pa.RecordBatch.from_pydict({
                "block": [next(names)], "hashes": [pack_sorted(hashes)], "ids": [pack(ids)],
                "lengths": [pack(lengths.astype("<i8"))], "learned": [pack(np.array(learned, dtype="u1"))], "docs": [keys]},
                schema=pa.schema([("block", pa.string()), *[(c, pa.binary()) for c in ("hashes", "ids", "lengths", "learned")],
                                  ("docs", pa.list_(batch_key))]))

        for batch in batches:
            for k, learn, text in zip(*batch.columns):
                keys.append(k.as_py())
                texts.append(text.as_py())
                learned.append(learn.as_py())
                held += len(texts[-1] or b"") // 6 + 1
                if held >= BLOCK_TOKENS:
                    yield block()
                    keys, texts, learned, held = [], [], [], 0
        if texts:
            yield block()

    blocks = cut_lineage(rows.mapInArrow(
        read, f"block string, hashes binary, ids binary, lengths binary, learned binary, docs array<{kind}>"), "blocks")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                hashes, ids, lengths = unpack_sorted(row["hashes"]), unpack(row["ids"], "<u4"), unpack(row["lengths"], "<i8")
                learned = np.repeat(unpack(row["learned"], "u1") > 0, lengths)
                keys, _, _, place = block_pairs(hashes, ids)
                levels = [(hashes, np.bincount(ids[learned], minlength=len(hashes))),
                          (keys, np.bincount(place[learned], minlength=len(keys)))]
                out = {"block": [row["block"]] * parts, "part": list(range(parts))}
                for name, (values, n) in zip(("word", "pair"), levels):
                    # Equal shares of the hash range: a word and all that follows it meet in one part.
                    share = (values >> HALF) * np.uint64(parts) >> HALF
                    cuts = np.searchsorted(share, np.arange(parts + 1, dtype=np.uint64))
                    out[f"{name}s"] = [pack_sorted(values[a:b]) for a, b in zip(cuts, cuts[1:])]
                    out[f"{name}_counts"] = [pack(n[a:b].astype("<u4")) for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_pydict(out, schema=pa.schema([("block", pa.string()), ("part", pa.int32()), *[
                    (c, pa.binary()) for c in ("words", "word_counts", "pairs", "pair_counts")]]))

    def answer(table: pa.Table) -> pa.Table:
        each = lambda name, read: [read(value.as_py()) for value in table[name]]
        counts = lambda data: unpack(data, "<u4")
        asked = each("words", unpack_sorted)
        words, totals = add_up(asked, each("word_counts", counts))
        word_totals = [pack(totals[np.searchsorted(words, w)].astype("<u8")) for w in asked]
        contexts, first = np.unique(words >> HALF, return_index=True)
        held = np.add.reduceat(totals, first) if len(first) else totals

        asked = each("pairs", unpack_sorted)
        pairs, seen = add_up(asked, each("pair_counts", counts))
        pairs, seen = pairs[seen > 0], seen[seen > 0]
        share = seen / (held[np.searchsorted(contexts, pairs >> HALF)] + PRIOR)
        trie = Trie(contexts.astype(np.uint32), pairs, np.log10(share))
        n = table.num_rows
        return pa.table({
            "block": table["block"], "part": table["part"], "totals": pa.array(word_totals, pa.binary()),
            "shares": pa.array([pack(trie.look_up(p)) for p in asked], pa.binary()),
            "types": pa.array([int((totals > 0).sum())] * n, pa.int64()), "tokens": pa.array([int(totals.sum())] * n, pa.int64())})

    answers = cut_lineage(blocks.mapInArrow(
        ask, "block string, part int, words binary, word_counts binary, pairs binary, pair_counts binary").groupBy("part").applyInArrow(
        answer, "block string, part int, totals binary, shares binary, types long, tokens long"), "answers")
    corpus = answers.groupBy("part").agg(F.max("types").alias("types"), F.max("tokens").alias("tokens")).agg(
        F.coalesce(F.sum("types"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    n_types, n_tokens = int(corpus[0]), int(corpus[1])

    def score(block: pa.Table, told: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        hashes, ids, lengths = unpack_sorted(row["hashes"]), unpack(row["ids"], "<u4"), unpack(row["lengths"], "<i8")
        told = told.sort_by("part")
        total = np.concatenate([unpack(t.as_py(), "<u8") for t in told["totals"]]).astype(np.float64)
        share = share_of(np.concatenate([unpack(t.as_py(), "<u2") for t in told["shares"]]))
        _, context, word, place = block_pairs(hashes, ids)
        one = (total + 1) / (n_tokens + n_types + 1)
        by_pair = np.log10(share + PRIOR / (total[context] + PRIOR) * one[word])
        starts = np.cumsum(lengths) - lengths
        add = lambda values: np.add.reduceat(values, starts)
        return pa.table({"key": pa.array(row["docs"], batch_key), "n_tokens": lengths,
                         "n_known": add((total > 0)[ids].astype(np.int64)), "base_score": add(np.log10(one)[ids]),
                         "score": add(by_pair[place])})

    scored = blocks.groupBy("block").cogroup(answers.select("block", "part", "totals", "shares").groupBy("block")).applyInArrow(
        score, f"key {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(n_tokens).cast("long")).withColumnRenamed("key", key)
