"""Corpus jobs over a folder of tables, each returning one row per document or page.

The operators return texts, spans and segments; these jobs condense them to counts and
digests that can be compared between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm import (chat, decontamination, language, mixing, pages, quality, repeats, revisits, sharding,
                           scoring, simhash, token_counts)
from orderlake.llm.frames import words
from orderlake.session import scratch_path

N_SHARDS = 24
#: Weights that sources get in turn.
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
#: Tokenizer whose tokens are counted, a file in the folder that TOKENIZER_DIR names.
TOKENIZER = "byte_bpe_50k.json"
#: Tokens that fit a training context.
CONTEXT_TOKENS = 1024


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics and the verdict of line-first cleaning for every document."""
    judged = quality.judge_documents(table(spark, sf_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "kept_share")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which benchmark items every document quotes, and how many of its words that covers."""
    found = decontamination.find_passages(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"), "spans")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more."""
    data = F.coalesce(F.col("text").cast("binary"), F.lit("").cast("binary"))
    docs = table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(data) + 8).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
        F.lit("key").alias("law"))
    return sharding.assign_shards(docs, "doc_id", N_SHARDS).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot",
        sharding.jump_shard(F.col("doc_id"), N_SHARDS + 1).alias("grown_shard"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of one and a half times the corpus takes."""
    docs = table(spark, sf_dir, "documents").select(
        "doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"))
    return mixing.mix_sources(docs, "source", "doc_id", "size", SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", "taken", "mix_shard")


def conversation_messages(conversations: DataFrame) -> DataFrame:
    """Conversations as reply trees: every turn answers the one before it.

    Rows go by turn, null turns last, and then by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    place = F.row_number().over(order)
    return conversations.select("conv_id", "role", "text", place.alias("id")).select(
        F.col("conv_id").alias("tree"), "id", F.when(F.col("id") > 1, F.col("id") - 1).alias("parent"),
        "role", "text", F.lit(0.0).alias("score"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and digest what can be read back from the result."""
    done = chat.format_paths(chat.reply_paths(conversation_messages(conversations)))
    read = done.select(F.col("tree").alias("conv_id"), chat.full_text(F.col("segments")).alias("formatted"),
                       chat.loss_text(F.col("segments")).alias("loss"))
    read = read.withColumn("turns", chat.read_turns(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    chars = lambda text: F.length(text).cast("long")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), digest(said).alias("turns_sha256"),
        chars(F.col("loss")).alias("loss_chars"), digest(F.col("loss")).alias("loss_sha256"),
        chars(F.col("formatted")).alias("formatted_chars"))


def revisit_digests(captures: DataFrame) -> DataFrame:
    """The response behind every not-modified revisit, with its renewed headers and body digest."""
    found = revisits.resolve_revisits(captures)
    return found.select("record_id", "url", "response_id", "outcome", F.to_json("headers").alias("headers"),
                        F.octet_length("body").cast("long").alias("body_bytes"),
                        F.sha2(F.col("body").cast("binary"), 256).alias("body_sha256"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, sf_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    model = language.fit(docs.filter(~F.col("held_out")))
    return language.identify(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", F.col("nearest_lang").alias("lang_pred"), "score", "accepted")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    rows = table(spark, sf_dir, "pages").select("page_id", "url", "html")
    return pages.extract_main_text(rows, pages.learn_trees(rows)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How well a bigram model of six sevenths of the documents predicts each document."""
    docs = table(spark, sf_dir, "documents")
    held_out = lambda key: F.crc32(key.cast("string").cast("binary")) % 7 == 2
    return scoring.score_documents(docs, ~held_out(F.col("doc_id"))).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document, and whether it is over the length of a training context."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text", F.coalesce(
        F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = token_counts.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER),
                                        scratch_path(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def repeat_digests(docs: DataFrame) -> DataFrame:
    """The longest periodic run of every document, and digests of all runs and of the text without repeats."""
    found = repeats.collapse_runs(docs)
    longest = F.element_at(F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shortness"), r["start"].alias("start"), r["period"].alias("period")))), 1)
    found = found.withColumn("longest", F.when(F.size("runs") > 0, longest))
    length = -F.col("longest.shortness")
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        length.alias("length"), F.col("longest.period").alias("period"),
        F.floor(1000 * length / F.col("longest.period")).alias("exponent_milli"),
        digest(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("")).alias("runs_sha256"),
        digest(F.col("collapsed")).alias("collapsed_sha256"), "n_words")
