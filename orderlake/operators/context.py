"""The master rows that a document may concern, as context for its extraction call.

Whole masters don't fit a model call. Products are found by a code in the text, or by the
words that a text line shares with their description; customers by VAT number, or by
their name in a text line.

Of all products that contain the same words of a line, only the smallest can be among its best.
So each group of words that could decide for a product keeps its best few products, and a line
looks up the groups that its own words form. Lines and descriptions with too many words for
that are joined on rare words: a product that shares half of its words with a line shares one
of its rarer half. Names are looked up as phrases of a line that start with a name's first word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.text import word_tokens
from orderlake.operators.extraction import customer_line, product_line
from orderlake.operators.matching import normalise_name
from orderlake.session import cut_lineage

#: Words of a line or description of which all groups are looked up; their number doubles with each word.
MOST_GROUPED = 9


def _first(df: DataFrame, n: int, group: str, *order) -> DataFrame:
    """The first ``n`` rows of each group."""
    rank = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") <= n).drop("_rank")


def _word_groups(words: Column) -> Column:
    """Every group of the sorted ``words``, the empty one too, as text with a space before each word."""
    return F.aggregate(words, F.array(F.lit("")), lambda groups, word: F.concat(
        groups, F.transform(groups, lambda group: F.concat(group, F.lit(" "), word))))


def _known_words(lines: DataFrame, known: DataFrame) -> DataFrame:
    """The sorted words of each text line that are in ``known`` (column ``_word``); no row if none is."""
    each = lines.select("document_id", "_line", F.explode(word_tokens(F.col("line"))).alias("_word"))
    return each.join(known, "_word").groupBy("document_id", "_line").agg(
        F.array_sort(F.collect_list("_word")).alias("_text")).select("document_id", "_text")


def _by_groups(texts: DataFrame, products: DataFrame, n: int) -> DataFrame:
    """Candidates among ``products`` that share words with ``texts``, the ``n`` best of each text included."""
    groups = products.select(F.size("_words").alias("_size"), "codice", F.explode(_word_groups(F.col("_words"))).alias("_group"))
    shared = F.length("_group") - F.length(F.replace("_group", F.lit(" ")))
    groups = groups.withColumn("_shared", shared).where((F.col("_shared") > 0) & (F.col("_shared") * 2 >= F.col("_size")))
    best = _first(groups, n, "_group", "_size", "codice").groupBy("_group").agg(F.collect_list(
        F.struct((-F.col("_shared")).alias("order"), F.col("_size").alias("size"), "codice")).alias("_found"))
    # The stored lines look small enough to broadcast, but their groups of words are many times larger.
    return texts.select("_key", F.explode(_word_groups(F.col("_text"))).alias("_group")).join(
        best.hint("merge"), "_group").select("_key", "_found")


def _by_rare_words(texts: DataFrame, products: DataFrame, frequency: DataFrame) -> DataFrame:
    """All ``products`` that have at least half of their words in common with one of ``texts``."""
    sets = products.groupBy(F.array_join("_words", " ").alias("_set")).agg(
        F.first("_words").alias("_words"), F.collect_list("codice").alias("_codes"))
    ranked = sets.select("_set", F.explode("_words").alias("_word")).join(frequency, "_word").groupBy("_set").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_n", "_word"))), lambda x: x["_word"]).alias("_ranked"))
    rare = ranked.join(sets, "_set").withColumn("_rare", F.slice("_ranked", 1, F.floor(F.size("_ranked") / 2).cast("int") + 1))
    shared, size = F.size(F.array_intersect("_words", "_text")), F.size("_words")
    return (
        texts.select("*", F.explode("_text").alias("_word"))
        .join(rare.select("_words", "_codes", "_rare", F.explode("_rare").alias("_word")), "_word")
        .where((F.array_intersect("_rare", "_text")[0] == F.col("_word")) & (shared * 2 >= size))  # each pair once
        .select("_key", F.transform("_codes", lambda code: F.struct(
            (-shared).alias("order"), size.alias("size"), code.alias("codice"))).alias("_found")))


def _described(lines: DataFrame, products_unique: DataFrame, n: int) -> DataFrame:
    """The ``n`` products that share most words with each text line, if at least half of theirs."""
    words = F.array_sort(word_tokens(F.col("descrizione")))
    coded = products_unique.select("codice", words.alias("_words"), F.array_join(words, " ").alias("_set")).where(
        F.size("_words") > 0)
    # Equal descriptions tie, and smaller codes win.
    coded = cut_lineage(_first(coded, n, "_set", "codice"), "described-products")
    frequency = coded.select("_set", "_words").dropDuplicates(["_set"]).select(F.explode("_words").alias("_word")).groupBy(
        "_word").agg(F.count(F.lit(1)).alias("_n"))
    keyed = cut_lineage(_known_words(lines, frequency.select("_word")).withColumn(
        "_key", F.array_join("_text", " ")).distinct(), "line-words")
    texts = cut_lineage(keyed.select("_key", "_text").dropDuplicates(["_key"]), "different-lines")
    few_words, short = F.size("_text") <= MOST_GROUPED, F.size("_words") <= MOST_GROUPED
    found = (_by_groups(texts.where(few_words), coded.where(short), n)
             .unionByName(_by_rare_words(texts.where(few_words), coded.where(~short), frequency))
             .unionByName(_by_rare_words(texts.where(~few_words), coded, frequency)))
    best = found.select("_key", F.explode("_found").alias("_one")).groupBy("_key", "_one.codice").agg(
        F.min("_one").alias("_one"))
    best = _first(best, n, "_key", "_one").select("_key", F.col("codice").alias("chiave"))
    return keyed.select("document_id", "_key").join(best, "_key").select("document_id", "chiave")


def _named(lines: DataFrame, customers: DataFrame, n: int) -> DataFrame:
    """Customers whose normalised name stands as whole words in a text line."""
    bearers = _first(customers.where(F.col("_norm") != ""), n, "_norm", "id")
    words = F.split("_norm", " ")
    starts = bearers.select(words[0].alias("_word"), F.size(words).alias("_size")).distinct()
    phrases = (
        lines.select("document_id", F.split(normalise_name(F.col("line")), " ").alias("_words"))
        .select("*", F.posexplode("_words").alias("_at", "_word")).join(starts, "_word")
        .where(F.col("_at") + F.col("_size") <= F.size("_words"))
        .select("document_id", F.array_join(F.slice("_words", F.col("_at") + 1, F.col("_size")), " ").alias("_norm")))
    return phrases.distinct().join(bearers, "_norm").select("document_id", F.col("id").alias("chiave"))


def document_context(documents: DataFrame, customers_unique: DataFrame, products_unique: DataFrame,
                     products_per_line: int = 5, customers_per_document: int = 10) -> DataFrame:
    """Candidate master rows per document: ``document_id, tipo, chiave, riga``.

    ``tipo`` is 'catalogo' or 'clienti', ``chiave`` the code or id and ``riga`` the row as a
    line of text. Case doesn't matter. A document without candidates has no rows.
    """
    texts = documents.dropDuplicates(["document_id"]).select("document_id", "body_text")
    lines = texts.select("document_id", F.posexplode(F.split("body_text", "\n")).alias("_line", "line"))
    pieces = texts.select("document_id", F.explode(F.array_distinct(F.split(F.lower("body_text"), r"[\s|]+")))
                          .alias("_piece")).where(F.col("_piece") != "")

    codes = products_unique.select(F.lower("codice").alias("_piece"), F.col("codice").alias("chiave"))
    products = pieces.join(codes, "_piece").select("document_id", "chiave").unionByName(
        _described(lines, products_unique, products_per_line)).distinct()
    catalog = products.join(products_unique.select(F.col("codice").alias("chiave"), product_line().alias("riga")),
                            "chiave").select("document_id", F.lit("catalogo").alias("tipo"), "chiave", "riga")

    customers = customers_unique.select("id", F.lower("partita_iva").alias("_piece"),
                                        F.coalesce(normalise_name(F.col("ragione_sociale")), F.lit("")).alias("_norm"),
                                        customer_line().alias("riga"))
    by_number = pieces.join(customers, "_piece").select("document_id", F.col("id").alias("chiave"),
                                                        F.lit(1).alias("_number"))
    by_name = _named(lines, customers.select("id", "_norm"), customers_per_document).withColumn("_number", F.lit(0))
    named = by_number.unionByName(by_name).groupBy("document_id", "chiave").agg(F.max("_number").alias("_number")).join(
        customers.select(F.col("id").alias("chiave"), F.length("_norm").alias("_length"), "riga"), "chiave")
    named = _first(named, customers_per_document, "document_id", F.desc("_number"), F.desc("_length"), "chiave")
    return catalog.unionByName(named.select("document_id", F.lit("clienti").alias("tipo"), "chiave", "riga"))


def add_context(requests: DataFrame, context: DataFrame) -> DataFrame:
    """Requests with ``context``: the document's candidate lines, joined by newlines (empty if none)."""
    lines = context.groupBy("document_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("tipo", "chiave", "riga"))),
                                 lambda x: x["riga"]), "\n").alias("context"))
    return requests.join(lines, "document_id", "left").withColumn("context", F.coalesce("context", F.lit("")))
