"""Line-first cleaning of documents (DataFrame functions only)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.frames import BLANKS, WORD_CLASS, bind, free_name, words

#: Characters that count as symbols rather than text.
SYMBOLS = "#*$%&|<>"
#: Prose ends its sentences with one of these, perhaps inside quotes or brackets.
SENTENCE_END = r"[.!?:;…。！？؟।][\p{Pe}\p{Pf}\"'*_]*(?:[\x20\x09-\x0D]|$)"
#: Separators between the links of a menu or a breadcrumb trail.
MENU_SEPARATORS = "|•·»›→/"
#: Phrases of legal notices, consent banners and page furniture.
BOILERPLATE = (
    "all rights reserved", "licensed under", "terms of use", "terms of service", "privacy policy",
    "cookie policy", "uses cookies", "accept cookies", "enable javascript", "lorem ipsum",
    "sign up for our newsletter", "subscribe to our newsletter", "click here to",
)
#: A line fails with this share of its words being menu separators, carrying symbols, or shouted.
MAX_SEPARATOR_SHARE, MAX_SYMBOL_SHARE, MAX_SHOUT_SHARE = 0.2, 0.3, 0.5
#: A document needs this share of its word characters to survive the cleaning.
MIN_KEPT_SHARE = 0.5


def _matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _holds_any(text: Column, parts) -> Column:
    """Whether the text contains one of the strings."""
    found = F.lit(False)
    for part in parts:
        found = found | F.contains(text, F.lit(part))
    return found


def lacks_sentence(line: Column) -> Column:
    """A line with words but no sentence end: a heading, a menu entry, a fragment."""
    return ~line.rlike(SENTENCE_END) & line.rlike(WORD_CLASS)


def line_fails(line: Column) -> Column:
    """Whether one line breaks a punctuation, navigation or boilerplate rule.

    * punctuation: no sentence ends in it, many of its words carry symbols, or many
      of its words end in repeated exclamation marks;
    * navigation: many of its words are menu separators;
    * boilerplate: it holds a known phrase.

    Blank lines never fail.
    """
    n_words = _matches(line, WORD_CLASS + "+")
    alone = rf"(?<!{WORD_CLASS})[{MENU_SEPARATORS}](?!{WORD_CLASS})"
    return lacks_sentence(line) | (
        (_matches(line, rf"[{SYMBOLS}]{{2,}}|[#*$%&<>](?!{WORD_CLASS})") > MAX_SYMBOL_SHARE * n_words)
        | (_matches(line, r"[!?]{2,}") > MAX_SHOUT_SHARE * n_words)
        | (_matches(line, alone) > MAX_SEPARATOR_SHARE * n_words)
        | _holds_any(F.lower(line), BOILERPLATE))


def clean_lines(df: DataFrame, text: str = "text") -> DataFrame:
    """Judge every line, drop those that fail, then judge the document by its loss.

    Adds ``clean_text``, the lines that passed, in order; ``kept_share``, the share
    of non-blank characters they hold; and ``passes``, whether that share is at
    least ``MIN_KEPT_SHARE``. A null text gives a null ``clean_text``; a text
    without words has lost nothing and passes with a share of 1. Input columns of
    these names are replaced.
    """
    whole, lines = F.col(text), F.split(F.col(text), "\n")
    # Most texts hold nothing that the costly rules look for; the first rule is enough there.
    signs = [*SYMBOLS, *MENU_SEPARATORS, "!!", "!?", "?!", "??"]
    suspect = _holds_any(whole, signs) | _holds_any(F.lower(whole), BOILERPLATE)
    passed = F.when(suspect, F.filter(lines, lambda x: ~line_fails(x))).otherwise(
        F.filter(lines, lambda x: ~lacks_sentence(x)))
    df = df.withColumn("clean_text", F.array_join(passed, "\n"))
    before, after = n_word_chars(whole), n_word_chars(F.col("clean_text"))
    share = F.when((F.col("clean_text") == whole) | (before == 0), F.lit(1.0)).otherwise(after / before)
    return (df.withColumn("kept_share", F.coalesce(share, F.lit(1.0)))
            .withColumn("passes", F.col("kept_share") >= MIN_KEPT_SHARE))


def n_word_chars(text: Column) -> Column:
    """Characters (code points) that aren't blank."""
    return F.length(F.translate(F.coalesce(text, F.lit("")), BLANKS, "")).cast("long")


def n_symbols(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    return (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long")


def n_duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(WORD_CLASS))
    return bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def with_repeated_words(df: DataFrame, tokens: str, out: str) -> DataFrame:
    """Add ``out``: how many words stand in three-word windows that occur at least twice.

    Each window becomes one long: its hash, with its position in the last bits. Once
    sorted, equal windows are neighbours. The positions of repeated windows, in order,
    each add three words, or fewer where they overlap the one before.
    """
    bits, hashed, packed = (free_name(df, x) for x in ("position_bits", "word_hashes", "windows"))
    w, b, h, s = F.col(tokens), F.col(bits), F.col(hashed), F.col(packed)
    left = lambda x, n: F.call_function("shiftleft", x, n)
    right = lambda x, n: F.call_function("shiftright", x, n)
    window = lambda i: F.get(h, i - 1).bitwiseXOR(left(F.get(h, i), F.lit(1))).bitwiseXOR(
        left(F.get(h, i + 1), F.lit(2)))
    pack = lambda i: F.coalesce(left(right(window(i), b), b).bitwiseOR(i.cast("long")), F.lit(0))
    df = df.withColumn(bits, F.ceil(F.log2(F.size(w) + 1.0)).cast("int"))
    df = df.withColumn(hashed, F.transform(w, lambda x: F.xxhash64(x)))
    df = df.withColumn(packed, F.sort_array(F.when(F.size(h) > 3, F.transform(
        F.sequence(F.lit(1), F.size(h) - 2), pack)).otherwise(F.array().cast("array<bigint>"))))

    same = lambda x, k: F.coalesce(right(F.get(s, k), b) == right(x, b), F.lit(False))
    place = lambda x: x.bitwiseAND(left(F.lit(1).cast("long"), b) - 1)
    repeated = F.sort_array(F.transform(
        F.filter(s, lambda x, k: same(x, k + 1) | same(x, k - 1)), place))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    step = lambda a, i: F.struct((a["n"] + i + 2 - F.greatest(a["end"], i - 1)).alias("n"),
                                 (i + 2).alias("end"))
    return df.withColumn(out, F.aggregate(repeated, start, step, lambda a: a["n"])).drop(bits, hashed, packed)


def with_text_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """Add word, symbol and repetition counts, and ``base_failed``.

    ``base_failed`` marks texts of fewer than 50 words and texts where more than
    half of the words stand in repeated three-word windows. A null text counts as
    empty. Input columns of these names are replaced.
    """
    tokens = free_name(df, "tokens")
    df = df.withColumn(tokens, words(F.col(text)))
    df = df.withColumn("n_words", F.size(tokens).cast("long"))
    df = with_repeated_words(df, tokens, "n_repeat_words").drop(tokens)
    return df.withColumns({
        "word_chars": n_word_chars(F.col(text)), "n_symbols": n_symbols(F.col(text)),
        "n_dup_lines": n_duplicate_lines(F.col(text)),
        "base_failed": (F.col("n_words") < 50)
        | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))})


def judge_documents(df: DataFrame, text: str = "text") -> DataFrame:
    """Text statistics, cleaned text and ``kept``, the verdict on each document."""
    judged = clean_lines(with_text_statistics(df, text), text)
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("passes"))


def drop_rejected(df: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, with only the lines that pass; columns as before.

    ``n_chars``, if there is such a column, follows the new text.
    """
    # Apart from the text, the columns go through in one, so that none meets a statistic of its name.
    rest = [c for c in df.columns if c != text]
    packed = df.select(F.col(text).alias("text"), F.struct(*rest).alias("rest"))
    # A filter would be pushed below the columns that the verdict comes from, and compute each of
    # them again wherever it is used. Repeating a row once or not at all keeps them computed once.
    kept = judge_documents(packed).withColumn("chosen", F.explode(F.array_repeat(
        F.lit(1), F.when(F.col("kept"), 1).otherwise(0))))
    own = {text: F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return kept.select(*[own[c].alias(c) if c in own else F.col("rest")[c].alias(c) for c in df.columns])
