"""Matching extracted lines to the catalog and order customers to the master.

Products: an explicit catalog code wins; otherwise descriptions are compared
as token sets with the Jaccard index, each distinct set once. Tokens are ordered
from rare to common. Two sets that reach the threshold share so many tokens that
the first shared one has enough others after it in both; which sizes allow that
is known per token, so sets are joined on token and size, and a common word
brings together only sets that have little else. Lines that reach no product
need only their highest score: for those, products that have the same common
words count as one.

Customers: names are normalised and matched exactly with an equi-join. Names
with no exact match are compared by edit distance only with master names that
share the same digit runs and pass a bigram prefix filter. Two strings within
edit distance d share at least max(len) - 1 - 2d bigrams; with the 0.85
similarity bound that is at least 0.7 x len - 1 for either string, so taking
each string's rarest ``len - ceil(0.7 x len - 1)`` bigrams guarantees every
qualifying pair shares one. The filter is exact and never builds all pairs of
a block.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake import config
from orderlake.functions import jsonx
from orderlake.functions.text import digit_runs, is_blank, strip_ws, word_tokens
from orderlake.session import cut_lineage


# ---------------------------------------------------------------- products

def answer_lines(parsed: DataFrame) -> DataFrame:
    """One row per righe element of parsed answers, numbered from 1, fields as variants/text."""
    righe = F.try_variant_get(F.col("_obj"), "$.righe", "array<variant>")
    exploded = parsed.where(F.col("parse_ok")).select(
        "document_id", F.posexplode(righe).alias("_pos", "_line"))
    ln = F.col("_line")
    return exploded.select(
        "document_id",
        (F.col("_pos") + 1).cast("int").alias("line_number"),
        jsonx.text_field(ln, "descrizione_raw").alias("descrizione_raw"),
        jsonx.text_field(ln, "codice").alias("codice"),
        jsonx.text_field(ln, "descrizione").alias("descrizione"),
        jsonx.field(ln, "quantita").alias("quantita"),
        jsonx.text_field(ln, "unita").alias("unita"),
        jsonx.field(ln, "prezzo_unitario").alias("prezzo_unitario"),
        jsonx.field(ln, "importo").alias("importo"),
    )


def _token_key(tokens: Column) -> Column:
    return F.array_join(F.array_sort(tokens), " ")


def _from_rare_to_common(sets: DataFrame, frequency: DataFrame) -> DataFrame:
    """Replace ``_tokens`` by pairs of frequency (``f``) and token (``t``), rarest first."""
    ranked = sets.select("_key", F.explode("_tokens").alias("t")).join(frequency, "t", "left").groupBy("_key").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("f", F.lit(0)).alias("f"), "t"))).alias("_tokens"))
    return sets.drop("_tokens").join(ranked, "_key")


def close_sets(lines: DataFrame, products: DataFrame, threshold: Fraction) -> DataFrame:
    """All pairs of token sets with a Jaccard index of at least ``threshold``, with their ``score``.

    Both sides have ``_key`` and ``_tokens`` as ordered by ``_from_rare_to_common``. The result
    has the lines' ``_key`` and the products' other columns. Sets of n and m tokens that reach a
    threshold a / b share a (n + m) / (a + b) tokens or more.
    """
    a, b = threshold.numerator, threshold.denominator
    left = lines.select("_key", F.col("_tokens.t").alias("_line"), F.size("_tokens").alias("_n"),
                        F.posexplode("_tokens.t").alias("_i", "_tok"))
    smallest = F.ceil(F.col("_n") * a / b)
    largest = F.floor((F.col("_n") - F.col("_i")) * (a + b) / a) - F.col("_n")
    left = left.where(smallest <= largest).withColumn("_m", F.explode(F.sequence(smallest, largest)))
    right = products.drop("_key").withColumns({"_product": F.col("_tokens.t"), "_m": F.size("_tokens").cast("long")}).select(
        "*", F.posexplode("_product").alias("_j", "_tok")).drop("_tokens").where(
        (F.col("_m") - F.col("_j")) * b >= F.col("_m") * a)
    shared = F.array_intersect("_line", "_product")
    found = left.join(right, ["_tok", "_m"]).where(
        ((F.col("_m") - F.col("_j")) * (a + b) >= (F.col("_n") + F.col("_m")) * a)
        & (F.get(shared, F.lit(0)) == F.col("_tok")))  # a pair that meets at several tokens counts at the first
    together = F.col("_n") + F.col("_m") - F.size(shared)
    return found.where(F.size(shared) * b >= together * a).withColumn("score", F.size(shared) / together).drop(
        "_line", "_n", "_i", "_tok", "_m", "_product", "_j")


def highest_scores(lines: DataFrame, products: DataFrame, common: int) -> DataFrame:
    """The highest Jaccard index of each line's token set with any product (``best``), without the product.

    Products are looked up by their rare tokens. Tokens in more than ``common`` products are
    compared apart: of all products with the same ones, the smallest scores highest.
    """
    part = F.filter("_tokens", lambda x: x["f"] > common)["t"]
    size = F.size("_tokens").alias("_m")
    rare = products.select(F.col("_tokens.t").alias("_product"), size, F.explode(
        F.filter("_tokens", lambda x: x["f"] <= common)["t"]).alias("_tok"))
    frequent = products.select(part.alias("_product"), size).where(F.size("_product") > 0).groupBy("_product").agg(
        F.min("_m").alias("_m")).withColumn("_tok", F.explode("_product"))
    asked = lines.select("_key", F.col("_tokens.t").alias("_line"), F.explode("_tokens.t").alias("_tok"))
    shared = F.size(F.array_intersect("_line", "_product"))
    return asked.join(rare.unionByName(frequent), "_tok").groupBy("_key").agg(
        F.max(shared / (F.size("_line") + F.col("_m") - shared)).alias("best"))


def description_scores(line_tokens: DataFrame, products_unique: DataFrame, threshold: float,
                       common: int = config.COMMON_TOKEN) -> DataFrame:
    """Best Jaccard score per distinct line token set, and the code when one product holds it.

    ``line_tokens`` has a ``_tkey`` and ``_tokens`` column. Output: ``_tkey``,
    ``best`` (highest score over the catalog, if a token is shared) and ``best_code`` (set
    only when ``best`` reaches ``threshold`` and exactly one product has it).
    """
    # Products with the same token set score alike: keep each set once, with its code count.
    sets = (products_unique.select("codice", word_tokens(F.col("descrizione")).alias("_tokens"))
            .withColumn("_key", _token_key(F.col("_tokens"))).where(F.size("_tokens") > 0)
            .groupBy("_key").agg(F.first("_tokens").alias("_tokens"), F.count(F.lit(1)).alias("_codes"),
                                 F.min("codice").alias("codice")))
    frequency = sets.select(F.explode("_tokens").alias("t")).groupBy("t").agg(F.count(F.lit(1)).alias("f"))
    products = cut_lineage(_from_rare_to_common(sets, frequency), "product-tokens")
    lines = cut_lineage(_from_rare_to_common(
        line_tokens.select(F.col("_tkey").alias("_key"), "_tokens").dropDuplicates(["_key"]), frequency), "line-tokens")
    close = cut_lineage(
        close_sets(lines, products, Fraction(str(threshold)))
        .groupBy("_key", "score").agg(F.sum("_codes").alias("n"), F.min("codice").alias("code"))
        .groupBy("_key").agg(F.max("score").alias("best"), F.max_by(
            F.when(F.col("n") == 1, F.col("code")), "score").alias("best_code")), "close-products")
    far = highest_scores(lines.join(close, "_key", "left_anti"), products, common)
    return close.unionByName(far, allowMissingColumns=True).withColumnRenamed("_key", "_tkey")


def match_products(lines: DataFrame, products_unique: DataFrame,
                   threshold: float = config.PRODUCT_SIMILARITY,
                   unmatched: str = config.UNMATCHED_CODE) -> DataFrame:
    """Catalog code per line: exact code, else a unique best description match, else NON_TROVATO."""
    codes = products_unique.select(F.col("codice").alias("_cat_code"))
    n_products = products_unique.agg(F.count(F.lit(1))).scalar()
    # Lines are read several times, and may come straight from answers that have yet to be parsed.
    base = cut_lineage(
        lines.select("document_id", "line_number", strip_ws(F.col("codice")).alias("_code"),
                     word_tokens(F.col("descrizione_raw")).alias("_tokens"))
        .join(codes, F.col("_code") == F.col("_cat_code"), "left")
        .withColumn("_tkey", _token_key(F.col("_tokens"))), "lines-to-match")
    need_text = base.where(F.col("_cat_code").isNull() & (F.size("_tokens") > 0))
    scores = description_scores(need_text, products_unique, threshold)
    joined = base.join(scores, "_tkey", "left")
    text_score = F.when(F.size("_tokens") > 0,
                        F.coalesce(F.col("best"), F.when(n_products > 0, F.lit(0.0))))
    by_text = F.col("best_code").isNotNull() & (F.col("best") >= F.lit(threshold))
    return joined.select(
        "document_id", "line_number",
        F.when(F.col("_cat_code").isNotNull(), F.col("_cat_code"))
        .when(by_text, F.col("best_code")).otherwise(F.lit(unmatched)).alias("matched_code"),
        F.when(F.col("_cat_code").isNotNull(), F.lit("code"))
        .when(by_text, F.lit("description")).otherwise(F.lit("none")).alias("method"),
        F.when(F.col("_cat_code").isNotNull(), F.lit(None).cast("double"))
        .otherwise(text_score).alias("score"),
    )


# ---------------------------------------------------------------- customers

def normalise_name(c: Column, suffixes=config.LEGAL_SUFFIXES) -> Column:
    """Lower-case, no dots, other symbols as spaces, collapsed, without a final legal-form word."""
    s = F.regexp_replace(F.lower(c), r"\.", "")
    s = F.regexp_replace(s, r"[^\p{L}\p{N}]+", " ")
    s = F.trim(F.regexp_replace(s, " +", " "))
    s = F.regexp_replace(s, "(^| )(" + "|".join(suffixes) + ")$", "")
    return F.trim(s)


def _placed_bigrams(names: DataFrame, bound: Fraction) -> DataFrame:
    """Bigrams of each ``norm`` with their places in it.

    Strings so short that a close partner may share no bigram also get an empty
    one, which brings them together.
    """
    n = F.length("norm")
    grams = F.when(n >= 2, F.expr("transform(sequence(1, length(norm) - 1), i -> struct(i AS at, substring(norm, i, 2) AS gram))")
                   ).otherwise(F.array().cast("array<struct<at:int,gram:string>>"))
    short = n * (2 * bound.numerator - bound.denominator) <= bound.denominator
    empty = F.struct(F.lit(0).alias("at"), F.lit("").alias("gram"))
    return names.select("norm", digit_runs(F.col("norm")).alias("_sig"), n.alias("_len"), F.explode(
        F.when(short, F.array_append(grams, empty)).otherwise(grams)).alias("_g")).select(
        "norm", "_sig", "_len", F.col("_g.at").alias("_at"), F.col("_g.gram").alias("_gram"))


def _prefix_rows(placed: DataFrame, freq: DataFrame, bound: Fraction) -> DataFrame:
    """Rarest bigrams of each string that any similar-enough partner must share.

    An edit changes at most two bigrams, so strings of length n within the bound
    share (2 * bound - 1) * n - 1 of them or more.
    """
    ranked = placed.join(freq, "_gram", "left").withColumn("_f", F.coalesce(F.col("_f"), F.lit(0)))
    rank = F.row_number().over(Window.partitionBy("norm").orderBy("_f", "_gram", "_at"))
    keep = F.col("_len") - F.ceil(
        (F.col("_len") * (2 * bound.numerator - bound.denominator) - bound.denominator) / bound.denominator)
    return ranked.withColumn("_r", rank).where(F.col("_r") <= keep).select("norm", "_sig", "_len", "_at", "_gram")


def close_names(names: DataFrame, masters: DataFrame, min_similarity: float) -> DataFrame:
    """Pairs (``norm``, ``candidate``, ``similarity``) of names that are close to a master name.

    Both inputs have one column ``norm`` of distinct normalised names. Close names have the
    same sequence of digit runs and a similarity (1 - edit distance / longer length) of at
    least ``min_similarity``, which must be over 0.5. Equal names have similarity 1.

    Names meet at a rare bigram and a length that is possible for a partner. Few bytes make
    many comparisons here, so the rows are spread over all cores whatever their size.
    """
    bound = Fraction(str(min_similarity))
    if not Fraction(1, 2) < bound <= 1:
        raise ValueError(f"min_similarity must be over 0.5 and at most 1, not {min_similarity}")
    a, b = bound.numerator, bound.denominator
    spark = names.sparkSession
    parts = max(spark.sparkContext.defaultParallelism * 4, int(spark.conf.get("spark.sql.shuffle.partitions")))
    key = ["_sig", "_gram", "_m"]
    grams = _placed_bigrams(masters, bound)
    freq = grams.groupBy("_gram").agg(F.count(F.lit(1)).alias("_f"))
    right = _prefix_rows(grams, freq, bound).withColumnsRenamed({"norm": "candidate", "_at": "_place", "_len": "_m"})
    left = _prefix_rows(_placed_bigrams(names, bound), freq, bound).withColumn("_m", F.explode(F.sequence(
        F.ceil(F.col("_len") * a / b).cast("int"), F.floor(F.col("_len") * b / a).cast("int"))))
    longer = F.greatest("_len", "_m")
    edits = F.floor(longer * (b - a) / b).cast("int")  # a shared bigram moves by one place an edit at most
    distance = F.call_function("levenshtein", F.col("norm"), F.col("candidate"), edits)  # -1 if there are more
    return (
        left.repartition(parts, *key).join(right.repartition(parts, *key).hint("merge"), key)
        .where(F.abs(F.col("_at") - F.col("_place")) <= edits)
        .select("norm", "candidate", longer.alias("_longer"), distance.alias("_d")).where(F.col("_d") >= 0).distinct()
        .select("norm", "candidate", F.when(F.col("_longer") == 0, F.lit(1.0)).otherwise(
            1 - F.col("_d") / F.greatest("_longer", F.lit(1))).alias("similarity")))


def master_names(customers_unique: DataFrame) -> DataFrame:
    """Distinct normalised master names: ``norm``, ``n_ids`` that bear it, and the last ``id`` and ``name``."""
    return customers_unique.select(
        "id", F.col("ragione_sociale").alias("name"), normalise_name(F.col("ragione_sociale")).alias("norm")
    ).where(F.col("norm").isNotNull()).groupBy("norm").agg(
        F.count(F.lit(1)).alias("n_ids"), F.max_by(F.struct("id", "name"), "id").alias("master"))


def resolve_customers(orders: DataFrame, customers_unique: DataFrame,
                      min_similarity: float = config.CUSTOMER_SIMILARITY) -> DataFrame:
    """Match each order's cliente_raw to one master id: EXACT, FUZZY, UNKNOWN or MISSING.

    ``orders`` has ``document_id`` and ``cliente_raw``. Output: document_id,
    status, matched_customer_id, matched_customer_name, confidence. Close names are
    searched once per distinct name, however many orders bear it.
    """
    masters = cut_lineage(master_names(customers_unique), "customer-names")
    named = cut_lineage(
        orders.select("document_id", is_blank(F.col("cliente_raw")).alias("_missing"),
                      normalise_name(F.col("cliente_raw")).alias("norm")).join(masters, "norm", "left"), "order-names")
    unmatched = named.where(~F.col("_missing") & F.col("n_ids").isNull()).select("norm").distinct()
    found = close_names(unmatched, masters.select("norm"), min_similarity).join(
        masters.select(F.col("norm").alias("candidate"), F.col("n_ids").alias("_n"), F.col("master").alias("_m")),
        "candidate")
    best = (
        found.groupBy("norm", "similarity").agg(F.sum("_n").alias("_ties"), F.max("_m").alias("_close"))
        .groupBy("norm").agg(F.max_by(F.struct("similarity", "_ties", "_close"), "similarity").alias("_best"))
        .where(F.col("_best._ties") == 1).select("norm", "_best"))
    status = (
        F.when(F.col("_missing"), F.lit("MISSING"))
        .when(F.col("n_ids") == 1, F.lit("EXACT"))
        .when(F.col("n_ids").isNull() & F.col("_best").isNotNull(), F.lit("FUZZY"))
        .otherwise(F.lit("UNKNOWN")))
    match = F.when(F.col("status") == "EXACT", F.col("master")).when(F.col("status") == "FUZZY", F.col("_best._close"))
    return named.join(best, "norm", "left").withColumn("status", status).select(
        "document_id", "status",
        match["id"].alias("matched_customer_id"), match["name"].alias("matched_customer_name"),
        F.when(F.col("status") == "EXACT", F.lit(1.0)).when(F.col("status") == "FUZZY", F.col("_best.similarity"))
        .alias("confidence"))


def customer_candidates(orders: DataFrame, customers_unique: DataFrame,
                        min_similarity: float = config.CUSTOMER_SIMILARITY) -> DataFrame:
    """Master names close to the name that each order states, to audit close-name matches.

    One row per order and distinct normalised master name (``candidato``) with its
    ``similarity``, the number of master ids that bear it, and whether the order was
    matched to one of them. Orders without a customer name have no rows.
    """
    masters = cut_lineage(master_names(customers_unique), "customer-names")
    named = orders.where(~is_blank(F.col("cliente_raw"))).select(
        "document_id", normalise_name(F.col("cliente_raw")).alias("norm"))
    close = close_names(named.select("norm").distinct(), masters.select("norm"), min_similarity)
    chosen = resolve_customers(orders, customers_unique).select(
        "document_id", normalise_name(F.col("matched_customer_name")).alias("_matched"))
    return (
        named.join(close, "norm").join(masters.select(F.col("norm").alias("candidate"), "n_ids"), "candidate")
        .join(chosen, "document_id", "left")
        .select("document_id", F.col("norm").alias("cliente"), F.col("candidate").alias("candidato"), "similarity",
                "n_ids", F.col("candidate").eqNullSafe(F.col("_matched")).alias("matched")))
