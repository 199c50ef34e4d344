"""Token counts that are computed once per text and tokenizer.

A cache table keeps the count of every text seen so far under two digests: of the text and
of the tokenizer. Texts are looked up in it, and only those it lacks are encoded, each once
however often it occurs, and added.
"""

from __future__ import annotations

import hashlib
import importlib.metadata
import json
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.frames import free_name
from orderlake.session import cut_lineage

CACHE_SCHEMA = "digest binary, n_tokens long, tokenizer string"
#: Digests (32 bytes each) that are sent to all tasks; more are shuffled.
SENT_DIGESTS = 200_000
#: Characters that are encoded together.
CHUNK_CHARS = 1_000_000

#: Before a single space or line feed between two visible characters of European scripts.
BETWEEN_WORDS = re.compile("(?<=[!-~\u00a1-\u167f])(?=[ \n][!-~\u00a1-\u167f])")
#: Words whose counts a task remembers.
KNOWN_WORDS = 1_000_000

LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}


def counts_by_word(tokenizer: str) -> bool:
    """Whether no token of this tokenizer (its JSON) reaches over ``BETWEEN_WORDS``.

    That holds for byte-level tokenizers, which part every text there before they look for
    tokens, unless a special token holds or takes in spaces.
    """
    spec = json.loads(tokenizer)
    parts = spec.get("pre_tokenizer") or {}
    return (spec.get("normalizer") is None and parts.get("type") == "ByteLevel" and parts.get("use_regex", True)
            and not parts.get("add_prefix_space") and not any(
                {" ", "\n"} & set(t["content"]) or t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]))


def remembering(count: Callable[[list[str]], list[int]]) -> Callable[[list[str]], list[int]]:
    """``count`` applied word by word, and only to words that it hasn't counted yet."""
    known: dict[str, int] = {}

    def counts(texts: list[str]) -> list[int]:
        if len(known) > KNOWN_WORDS:
            known.clear()
        words = [BETWEEN_WORDS.split(text) for text in texts]
        new = list(set().union(*words) - known.keys())
        known.update(zip(new, count(new)))
        return [sum(map(known.__getitem__, w)) for w in words]

    return counts


def load_counter(library: str, data: bytes) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of texts, without any that only mark begin or end."""
    if library == "sentencepiece":
        import sentencepiece
        pieces = sentencepiece.SentencePieceProcessor(model_proto=data)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_buffer(data)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    count = lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    return remembering(count) if counts_by_word(data.decode()) else count


def chunks(texts: list[str]) -> Iterator[list[str]]:
    """The texts in order, about ``CHUNK_CHARS`` at a time."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text)
        if size >= CHUNK_CHARS:
            yield chunk
            chunk, size = [], 0
    yield chunk


def encode(texts: DataFrame, library: str, data: bytes) -> DataFrame:
    """``digest`` and ``n_tokens`` of each row of ``digest`` and ``content``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(library, data)
        for batch in batches:
            counts = [n for chunk in chunks(batch.column("content").to_pylist()) for n in counter(chunk)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest"), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    return texts.select("digest", "content").mapInArrow(count, "digest binary, n_tokens long")


def stored_counts(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """The counts that a cache holds for one tokenizer; a new cache is made where there is none."""
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("ignore").partitionBy("tokenizer").parquet(cache)
    rows = spark.read.schema(CACHE_SCHEMA).parquet(cache).filter(F.col("tokenizer") == version)
    # Two runs at a time may both have added a text.
    return rows.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(df: DataFrame, tokenizer: str, cache: str, text: str = "text",
                 normalise: Callable[[Column], Column] = lambda c: c) -> DataFrame:
    """Add ``n_tokens``: how many tokens the tokenizer makes of each whole text.

    ``tokenizer`` is a file of the library tokenizers (``.json``) or sentencepiece
    (``.model``) that the Spark driver can read; tasks get its content. Special strings inside
    texts are handled as the library does by default. ``cache`` is a folder that all machines
    share. It may serve several tokenizers, and runs at the same time.

    ``normalise`` maps texts that the tokenizer can't tell apart to one, such as ``F.lower``
    if it ignores case: they then share an entry. Null texts count as empty. Repeated rows all
    get their count, and an own column ``n_tokens`` is replaced.
    """
    spark = df.sparkSession
    library = LIBRARIES[os.path.splitext(tokenizer)[1]]
    with open(tokenizer, "rb") as file:
        data = file.read()
    version = hashlib.sha256(f"{library} {importlib.metadata.version(library)}\n".encode() + data).hexdigest()

    df = df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() != "n_tokens"])
    content = F.coalesce(normalise(F.col(text)), F.lit(""))
    digest = F.unhex(F.sha2(content.cast("binary"), 256))
    texts = df.select(digest.alias("digest"), content.alias("content"))
    missing = cut_lineage(texts.select("digest").distinct().join(
        stored_counts(spark, cache, version), "digest", "left_anti"), "new-texts")
    if missing.count() <= SENT_DIGESTS:
        new = texts.join(F.broadcast(missing), "digest", "left_semi").dropDuplicates(["digest"])
    else:  # copies go first: a text may make up a large part of all
        new = texts.dropDuplicates(["digest"]).join(missing, "digest", "left_semi")
    encode(new, library, data).withColumn("tokenizer", F.lit(version)).write.mode("append").partitionBy(
        "tokenizer").parquet(cache)

    key = free_name(df, "digest")
    counts = stored_counts(spark, cache, version).withColumnRenamed("digest", key)
    return df.withColumn(key, digest).join(counts, key).drop(key)
