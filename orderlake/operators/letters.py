"""Reading order letters: articles named in running text, without a table or codes.

A letter lists items, each a description, a quantity and perhaps a unit, one after the
other in an order that the letter keeps. Nothing marks where a description ends, and
descriptions hold numbers of their own ("taglia 9"). What tells them apart is learned from
orders already read and from the catalog: which words begin, follow and end names, which
numbers are quantities and which words are units. The likeliest reading of a letter is
then found word by word (Viterbi decoding), for each order of the three parts that
letters already read have used.

Names become codes in the same way: an informal name stands for the article that it
meant most often, and other names for the closest name that is known.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from itertools import permutations
from math import inf, log

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.numbers import plain_decimal_text
from orderlake.functions.text import word_tokens
from orderlake.operators.matching import match_products
from orderlake.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The orders in which an item's name, quantity and unit may stand.
LAYOUTS = list(permutations(["name", "quantity", "unit"]))
#: Stands before the first and after the last word of a name; no word is empty.
EDGE = ""
#: Weight of what is known of single words, against what followed the word before in names.
BACKOFF = 0.2
#: Quantities that unseen numbers are shared out over.
OTHER_QUANTITIES = 100
QUANTITY = r"^[0-9]+([.,][0-9]+)?\z"
ITEMS = "array<struct<descrizione_raw:string,quantita:string,unita:string>>"


def text_words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != EDGE)


def layout_shares(letters: DataFrame, known: DataFrame) -> dict[tuple[str, ...], float]:
    """How often letters whose items are known keep each order of an item's parts.

    An order that no such letter keeps has no share, unless none keeps any.
    """
    part = {"name": "descrizione_raw", "quantity": "quantita", "unit": "unita"}
    items = known.withColumn("quantita", plain_decimal_text(F.col("quantita"))).groupBy("document_id").agg(
        F.sort_array(F.collect_list(F.struct("posizione", *part.values()))).alias("items"))
    said = lambda layout: F.flatten(F.transform("items", lambda x: F.flatten(F.array(
        *[text_words(x[part[p]]) for p in layout]))))
    kept = letters.join(items, "document_id").select(
        *[(text_words(F.col("testo")) == said(layout)).cast("long").alias(str(i)) for i, layout in enumerate(LAYOUTS)])
    counts = [n or 0 for n in kept.agg(*[F.sum(c).alias(c) for c in kept.columns]).first()]
    if not any(counts):
        return {layout: 1 / len(LAYOUTS) for layout in LAYOUTS}
    return {layout: n / sum(counts) for layout, n in zip(LAYOUTS, counts) if n}


def word_uses(known: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """How often words follow each other in names, and how often each word has which use.

    The first table has ``before``, ``word`` and ``together``; the second ``word``, ``named``,
    ``first``, ``last`` (within names), ``quantity`` and ``unit``.
    """
    names = known.select(F.col("descrizione_raw").alias("name")).unionByName(
        products.select(F.col("descrizione").alias("name")))
    edge = F.array(F.lit(EDGE))
    words = names.select(text_words(F.lower("name")).alias("w")).where(F.size("w") > 0)
    pairs = cut_lineage(words.select(F.explode(F.arrays_zip(
        F.concat(edge, "w").alias("before"), F.concat("w", edge).alias("word"))).alias("p")).groupBy(
        "p.before", "p.word").agg(F.count(F.lit(1)).alias("together")), "word-pairs")
    n, none = F.col("together"), F.lit(0)
    count = lambda df, word, **uses: df.select(word.alias("word"), *[
        uses.get(use, none).cast("long").alias(use) for use in ("named", "first", "last", "quantity", "unit")])
    uses = (
        count(pairs.where(F.col("word") != EDGE), F.col("word"), named=n, first=F.when(F.col("before") == EDGE, n))
        .unionByName(count(pairs.where(F.col("word") == EDGE), F.col("before"), last=n))
        .unionByName(count(known, plain_decimal_text(F.col("quantita")), quantity=F.lit(1)))
        .unionByName(count(known, F.lower(F.trim("unita")), unit=F.lit(1))))
    return pairs, cut_lineage(uses.where(F.col("word") != EDGE).groupBy("word").agg(
        *[F.coalesce(F.sum(c), none).alias(c) for c in uses.columns[1:]]), "word-uses")


def best_reading(words: Sequence, layout: tuple[str, ...], total) -> tuple[float, list[int]]:
    """The likeliest part of each word, as its place in the layout, and how likely that reading is.

    Every item has a name of one or more words and one number as its quantity; the unit,
    one word, may be missing. ``total`` has the sums of the words' uses. Unseen words and
    sequences get a small chance from what is known of single words.
    """
    unit = layout.index("unit")
    with_unit = (total.unit + 1) / (total.quantity + 2)
    no_unit = log(max(1 - with_unit, 1e-6))
    anywhere = lambda w: (w.named + 0.5) / (total.named + total.first + total.distinct)
    end = (total.first + 0.5) / (total.named + total.first + total.distinct)
    ends = lambda w: log((w.last + BACKOFF * end) / (w.named + BACKOFF))

    def enter(place: int, w) -> float:
        if layout[place] == "name":
            return log((w.first + BACKOFF * anywhere(w)) / (total.first + BACKOFF))
        if layout[place] == "unit":
            return log(with_unit * (w.unit + 0.01) / (total.unit + 1))
        return log((w.quantity + 1) / (total.quantity + OTHER_QUANTITIES)) if w.number else -inf

    came, score = [], [-inf] * 3
    for i, w in enumerate(words):
        before, score, back = score, [-inf] * 3, [0] * 3
        for place in range(3):
            # A part follows the one before it in the layout, or the one before a missing unit.
            steps = [(place - 1, 0.0)] + [(place - 2, no_unit)] * ((place - 1) % 3 == unit)
            if i == 0:
                ways = [(skip, place) for p, skip in steps if p < 0 and (p == -1 or unit == 0)]
            else:
                left = words[i - 1]
                ways = [(before[p % 3] + skip + (ends(left) if layout[p % 3] == "name" else 0.0), p % 3)
                        for p, skip in steps]
            ways = [(chance + enter(place, w), p) for chance, p in ways]
            if i and layout[place] == "name":
                ways.append((before[place] + log((w.together + BACKOFF * anywhere(w)) / (left.named + BACKOFF)), place))
            score[place], back[place] = max(ways, default=(-inf, 0))
        came.append(back)
    last = [(score[2] + (ends(words[-1]) if layout[2] == "name" else 0.0), 2)]
    if unit == 2:
        last.append((score[1] + no_unit + (ends(words[-1]) if layout[1] == "name" else 0.0), 1))
    chance, place = max(last)
    places = [place]
    for back in reversed(came[1:]):
        places.append(back[places[-1]])
    return chance, places[::-1]


def letter_reader(shares: dict[tuple[str, ...], float], total) -> Callable[[Sequence], list[dict]]:
    """A function from a letter's words to its items; a letter that can't be read has none."""

    def read(words: Sequence) -> list[dict]:
        if not words:
            return []
        readings = [(best_reading(words, layout, total), layout, share) for layout, share in shares.items()]
        (chance, places), layout, _ = max(readings, key=lambda r: r[0][0] + log(r[2]))
        items, before = [], 3
        for w, place in zip(words, places if chance > -inf else []):
            if place < before:
                items.append({part: [] for part in layout})
            items[-1][layout[place]].append(w.text)
            before = place
        return [{"descrizione_raw": " ".join(x["name"]), "quantita": x["quantity"][0],
                 "unita": " ".join(x["unit"]) or None} for x in items]

    return read


def known_names(known: DataFrame, products: DataFrame) -> DataFrame:
    """One row per set of name words: the article it meant most often (``codice``) and one such name."""
    names = known.select("codice", F.col("descrizione_raw").alias("descrizione")).unionByName(
        products.select("codice", "descrizione"))
    return names.withColumn("key", F.array_sort(word_tokens(F.col("descrizione")))).where(F.size("key") > 0).groupBy(
        "key", "codice").agg(F.count(F.lit(1)).alias("n"), F.min("descrizione").alias("descrizione")).groupBy("key").agg(
        F.max_by(F.struct("codice", "descrizione"), F.struct("n", "codice")).alias("best")).select("best.*")


def read_letters(letters: DataFrame, known: DataFrame, products_unique: DataFrame) -> DataFrame:
    """The items of order letters: ``document_id``, ``posizione`` from 1, ``descrizione_raw``,
    ``quantita``, ``unita`` and ``codice``.

    ``letters`` has ``document_id`` and ``testo``. ``known`` has the items of orders already read:
    ``document_id``, ``posizione``, ``descrizione_raw``, ``quantita``, ``unita`` and ``codice``. Letters of
    these documents only teach; the others are read. A letter without text, or in which no
    reading gives every item a quantity, has no rows. Names close to no known name have a null
    ``codice``. Repeated letters count once. Without known orders the catalog alone teaches.
    """
    letters = cut_lineage(letters.select("document_id", "testo").dropDuplicates(["document_id"]), "letters")
    known = cut_lineage(known.select("document_id", "posizione", "descrizione_raw", "quantita", "unita", "codice"),
                        "known-items")
    pairs, uses = word_uses(known, products_unique)
    total = uses.agg(F.count(F.lit(1)).alias("distinct"), *[
        F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in uses.columns[1:]]).withColumn(
        "distinct", F.col("distinct") + 1).first()
    read = F.udf(letter_reader(layout_shares(letters, known), total), ITEMS, useArrow=True)

    texts = letters.join(known, "document_id", "left_anti").select("document_id", text_words(F.col("testo")).alias("w"))
    words = texts.select("document_id", "w", F.posexplode("w").alias("i", "text")).select(
        "document_id", "i", "text", F.lower("text").alias("word"),
        F.lower(F.when(F.col("i") > 0, F.get("w", F.col("i") - 1)).otherwise(EDGE)).alias("before"))
    seen = words.join(pairs, ["before", "word"], "left").join(uses, "word", "left").withColumn(
        "number", F.col("text").rlike(QUANTITY))
    counts = ["together", *uses.columns[1:]]
    told = seen.groupBy("document_id").agg(F.sort_array(F.collect_list(F.struct(
        "i", "text", "number", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts]))).alias("words"))
    items = cut_lineage(told.select("document_id", F.posexplode(read("words")).alias("i", "item")).select(
        "document_id", (F.col("i") + 1).cast("int").alias("posizione"), "item.descrizione_raw",
        F.regexp_replace("item.quantita", ",", ".").try_cast("double").alias("quantita"), "item.unita"), "letter-items")

    asked = items.select("document_id", F.col("posizione").alias("line_number"), "descrizione_raw",
                         F.lit(None).cast("string").alias("codice"))
    named = match_products(asked, known_names(known, products_unique)).where(F.col("method") != "none").select(
        "document_id", F.col("line_number").alias("posizione"), F.col("matched_code").alias("codice"))
    return items.join(named, ["document_id", "posizione"], "left")
