"""Corpus operators on small made-up texts, against brute-force versions."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderlake.llm import decontamination, language, mixing, quality, queries, scoring, sharding, simhash

# Made-up texts: prose, shouting, a menu, a notice, copies, blanks and nothing at all.
PROSE = " ".join(f"House{i} stood{i} near{i} rivers{i}." for i in range(20))
TEXTS = [
    PROSE, PROSE, PROSE + " End.", None, "", " \n\t ", "one", "word " * 80,
    "\n".join(["Home | News | Shop | Help | About"] * 3 + [PROSE[:60]]), "BUY!! NOW!! " * 40,
    PROSE + "\nAll rights reserved. No copying.", "Über \u00a0 straße ñandú. " * 30, "x " * 5 + PROSE,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["a", "b", None][i % 3], "mine") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, slot string")


def split(text):
    return (text or "").encode().lower().split()


def test_text_statistics_equal_brute_force(docs):
    for r in quality.judge_documents(docs).collect():
        w = [x.decode() for x in (r.text or "").encode().split()]
        windows = Counter(zip(w, w[1:], w[2:]))
        covered = {i + j for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert r.base_failed == (len(w) < 50 or 2 * len(covered) > len(w))


def test_line_rules(docs):
    judged = {r.doc_id: r for r in quality.judge_documents(docs).collect()}
    assert judged[0].kept and judged[0].clean_text == PROSE
    assert judged[10].kept and judged[10].clean_text == PROSE
    assert not judged[8].passes and not judged[9].passes and judged[3].clean_text is None
    kept = {r.doc_id: r.text for r in quality.drop_rejected(docs).collect()}
    assert kept.keys() == {i for i, r in judged.items() if r.kept} and kept[10] == PROSE


def test_passages_equal_brute_force(spark, docs):
    items = [(1, PROSE[30:180]), (2, "one"), (3, None), (4, "..."), (5, PROSE[30:180]), (6, "not in any document at all")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for r in decontamination.find_passages(docs, benchmark).collect():
        w = decontamination.tokens((TEXTS[r.doc_id] or "").encode())
        hit, found = set(), set()
        for item, text in items:
            for window in decontamination.item_windows((text or "").encode()):
                for i in range(len(w) - len(window) + 1):
                    if w[i:i + len(window)] == window:
                        hit |= set(range(i, i + len(window)))
                        found.add(str(item))
        assert (r.n_words, {i for s in r.spans for i in range(s.start, s.end)}, set(r["items"])) == (len(w), hit, found)


def test_a_crowded_filter_gives_the_same(spark, docs, monkeypatch):
    benchmark = spark.createDataFrame([(i, PROSE[i * 40:i * 40 + 120]) for i in range(9)], "item_id long, text string")
    read = lambda: {r.doc_id: (r.n_words, r.spans, sorted(r["items"])) for r in decontamination.find_passages(
        docs, benchmark).collect()}
    whole = read()
    monkeypatch.setattr(decontamination, "FILTER_BITS", 4)
    assert read() == whole


def test_rows_with_equal_or_no_keys_stay_apart(spark, monkeypatch):
    rows = [(7, PROSE[:200]), (7, PROSE[300:700]), (7, "nothing quoted"), (None, PROSE[:300]), (None, None), (8, PROSE)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, PROSE[i * 40:i * 40 + 120]) for i in range(9)], "item_id long, text string")
    read = lambda: sorted(map(repr, decontamination.find_passages(df, benchmark).collect()))
    whole = read()
    monkeypatch.setattr(decontamination, "FILTER_BITS", 4)
    assert len(whole) == len(rows) and read() == whole


def test_fingerprint_links_equal_all_pairs():
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    near = [c ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, k, replace=False))) for c in codes for k in (1, 3, 4, 5, 6)]
    codes = np.unique(np.concatenate([codes, np.array(near, dtype=np.uint64)]))
    index = simhash.GrayIndex(np.zeros(len(codes), dtype=np.int64), codes)
    found = {frozenset((int(index.codes[a]), int(index.codes[b]))) for x, y in index.links(4) for a, b in zip(x, y)}
    assert found == {frozenset((int(a), int(b))) for i, a in enumerate(codes) for b in codes[:i] if int(a ^ b).bit_count() <= 4}


def test_links_found_chunk_by_chunk_connect_the_same(monkeypatch):
    later = iter([(np.array([3, 3]), np.array([4, 5])), (np.array([1, 0]), np.array([4, 5]))])
    assert list(simhash._forest(6, later)) == [0, 0, 2, 0, 0, 0]
    monkeypatch.setattr(simhash, "PAIR_CHUNK", 8)
    rng = np.random.default_rng(4)
    for _ in range(20):
        # Few of the 2^12 codes are used, so families are loose and connect over several steps.
        codes = rng.choice(1 << 12, 150, replace=False).astype(np.uint64) << np.uint64(20)
        index = simhash.GrayIndex(np.zeros(len(codes), dtype=np.int64), codes)
        close = np.bitwise_count(index.codes[:, None] ^ index.codes) <= 2
        group = np.arange(len(codes))
        for _ in codes:
            group = np.where(close, group, len(codes)).min(axis=1)
        assert np.array_equal(simhash._forest(len(codes), index.links(2)), group)


def test_near_duplicates_equal_brute_force(docs):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    codes = {i: simhash.fingerprint((t or "").encode()) for i, t in enumerate(TEXTS)}
    group = {i: i for i in codes}
    for _ in codes:
        for i in codes:
            group[i] = min(group[j] for j in codes if (codes[i] ^ codes[j]).bit_count() <= 4)
    assert {i: r.component_id for i, r in got.items()} == group
    assert {i: r.simhash % (1 << 64) for i, r in got.items()} == codes
    assert {r.doc_id for r in simhash.drop_near_duplicates(docs).collect()} == set(group.values())


def test_documents_without_or_with_repeated_ids_are_kept_once(spark):
    # Made-up texts that have nothing in common, and one that comes in two ids.
    text = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(5)]
    rows = [(None, text[0]), (None, text[1]), (3, text[1]), (4, text[2]), (4, text[2]), (4, text[3]), (5, text[4]), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("own"))
    kept = simhash.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted((str(r.doc_id), str(r.text), r.row) for r in kept.collect()) == sorted(
        (str(i), str(t), "own") for i, t in [(None, text[0]), (3, text[1]), (4, text[2]), (4, text[3]), (5, text[4]), (None, None)])


def test_pipeline_keeps_columns_that_have_names_of_its_own(spark, scratch):
    prose = [" ".join(f"House{i}{j} stood{j} near{i}{j} rivers{j}." for j in range(20)) for i in range(6)]
    names = ["kept", "n_words", "target", "taken", "size", "row", "rest"]
    docs = spark.createDataFrame([(i, t, "ab"[i % 2]) for i, t in enumerate(prose)], "doc_id long, text string, source string")
    docs.withColumns({c: F.concat(F.lit(c), "doc_id") for c in names}).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, prose[5][100:300])], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    result = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in result} == {0, 1, 2, 3, 4}
    assert all(r[c] == f"{c}{r.doc_id}" for r in result for c in names)


def test_shards(spark, docs):
    rows = sharding.assign_shards(docs, "doc_id", 3).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    for shard in {r.shard for r in rows}:
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own)))
    keys = spark.range(4000).select(*[sharding.jump_shard(F.col("id"), n).alias(f"n{n}") for n in (1, 24, 25)]).collect()
    moved = [k for k in keys if k.n24 != k.n25]
    assert all(k.n1 == 0 for k in keys) and all(k.n25 == 24 for k in moved) and 90 < len(moved) < 240


def test_mix_meets_targets(spark):
    # Made up: one source holds most rows, one is empty of words, one has no name.
    rows = [(i, "big" if i % 3 else ["small", None, "zero"][i // 3 % 3], 0 if i % 9 == 6 else i % 50 + 1) for i in range(900)]
    df = spark.createDataFrame(rows, "id long, source string, size long")
    mixed = mixing.mix_sources(df, "source", "id", "size", [5.0, 2.0, 1.0]).collect()
    assert len(mixed) == 900 and all(0 <= r.taken <= 2 * r["size"] for r in mixed)
    taken, target = Counter(), {r.source: r.target for r in mixed}
    for r in mixed:
        taken[r.source] += r.taken
    total = sum(r["size"] for r in mixed)
    assert math.isclose(sum(target.values()), 1.5 * total)
    assert all(abs(taken[s] - t) <= 2 for s, t in target.items())


def test_small_sources_stay_in_a_large_mix(spark):
    rows = [(i, "large", 40_000_000) for i in range(300)] + [(300 + i, "small", 10) for i in range(3)] + [(303, "tiny", 1)]
    df = spark.createDataFrame(rows, "id long, source string, size long")
    mixed = mixing.mix_sources(df, "source", "id", "size", [5.0, 2.0, 1.0], share=0.5).collect()
    taken = Counter()
    for r in mixed:
        taken[r.source] += r.taken
    assert taken["small"] == 60 and taken["tiny"] == 2 and abs(taken["large"] - 6_000_000_000) < 100


def test_mixed_documents_are_whole(spark):
    # Made-up texts; less than half of c's only one is due.
    rows = [(i, "w " * 50, s) for i, s in enumerate("a" * 60 + "b" * 25 + "d" * 60)] + [(145, "long " * 2700, "c")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("n_chars", F.length("text"))
    mixed = corpus_pipeline.mix(spark, df, "").collect()
    texts = {i: t for i, t, _ in rows}
    assert all(r.text == texts[r.doc_id] for r in mixed) and {r.source for r in mixed} == set("abcd")


def test_quotas_go_to_the_highest_quotients(spark):
    votes = [53.0, 24.0, 23.0, 7.0, 1.0]
    df = spark.createDataFrame([(i + 1, v) for i, v in enumerate(votes)], "rank int, target double")
    got = {r["rank"]: r.quotas for r in mixing.with_quotas(df, 40, 4).collect()}
    seats = Counter()
    for n in range(1, 41):
        seats[max(range(5), key=lambda i: (votes[i] / (2 * seats[i] + 1), -i))] += 1
        if n % 10 == 0:
            assert [got[i + 1][n // 10 - 1] for i in range(5)] == [seats[i] for i in range(5)]


def test_scores_equal_brute_force(docs):
    learn = F.col("doc_id") % 4 != 1
    tokens = {i: split(t) + [b"\n"] for i, t in enumerate(TEXTS)}
    train = [i for i in tokens if i % 4 != 1]
    words = Counter(w for i in train for w in tokens[i])
    pairs = Counter(p for i in train for p in zip([b"\n"] + tokens[i], tokens[i]))
    n, v = sum(words.values()), len(words)
    for r in scoring.score_documents(docs, learn).collect():
        w = tokens[r.doc_id]
        one = {x: (words[x] + 1) / (n + v + 1) for x in w}
        base = sum(math.log10(one[x]) for x in w)
        score = sum(math.log10((pairs[a, x] + scoring.PRIOR * one[x]) / (words[a] + scoring.PRIOR))
                    for a, x in zip([b"\n"] + w, w))
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(words[x] > 0 for x in w), n)
        assert math.isclose(r.base_score, base) and abs(r.score - score) < 1e-3 * len(w)


def test_blocks_and_parts_change_no_score(docs, monkeypatch):
    read = lambda: {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6), round(r.score, 6))
                    for r in scoring.score_documents(docs, F.col("doc_id") % 3 != 1).collect()}
    whole = read()
    monkeypatch.setattr(scoring, "BLOCK_TOKENS", 60)
    monkeypatch.setattr(scoring, "PART_BYTES", 900)
    assert read() == whole


def test_a_table_united_with_itself_is_scored_twice(docs):
    once = scoring.score_documents(docs, F.lit(True)).collect()
    twice = scoring.score_documents(docs.union(docs), F.lit(True)).collect()
    assert sorted(r.doc_id for r in twice) == sorted(2 * [r.doc_id for r in once])
    assert {r.train_tokens for r in twice} == {2 * r.train_tokens for r in once}
    assert len({(r.doc_id, r.n_tokens, r.n_known, r.score) for r in twice}) == len(once)


def test_successor_search():
    rng = np.random.default_rng(5)
    for top in (10, 5000, 1 << 40):
        values = np.unique(rng.integers(0, top, 2000, dtype=np.uint64))
        wanted = np.concatenate([values, rng.integers(0, top + 5, 2000, dtype=np.uint64)])
        at, found = scoring.EliasFano(values).successor(wanted)
        assert np.array_equal(at, np.searchsorted(values, wanted)) and np.array_equal(found, np.isin(wanted, values))


def test_language(spark):
    # Made-up sentences in two languages.
    en = [f"the weather in this town was never good, said {n} of them" for n in "one two three four five six".split()]
    de = [f"das Wetter in dieser Stadt war niemals schön, sagten {n} von ihnen" for n in "zwei drei vier acht neun elf".split()]
    df = spark.createDataFrame([(t, "en") for t in en] + [(t, "de") for t in de] + [(None, "en"), ("77 !", "de"), ("was", None)],
                               "text string, lang string")
    model = language.fit(df)
    asked = spark.createDataFrame([("the town was good",), ("die Stadt war schön",), (None,), ("",), ("12 ++",)], "text string")
    got = [(r.nearest_lang, 0 <= r.score <= 1) for r in language.identify(asked, model).collect()]
    assert got == [("en", True), ("de", True), ("und", True), ("und", True), ("und", True)]
    assert {r.nearest_lang for r in language.identify(asked, language.fit(df.limit(0))).collect()} == {"und"}


def test_languages_of_repeated_texts_are_learned(spark, monkeypatch):
    # Made up: each language repeats one sentence far more often than texts are sampled.
    monkeypatch.setattr(language, "MAX_TEXTS_PER_LANGUAGE", 5)
    texts = {"en": "the weather was never good here", "de": "das Wetter war hier niemals schön", "it": "il tempo qui non era mai bello"}
    rows = [(t, lang) for lang, t in texts.items() for _ in range(200)] + [(f"the town number {i}", "en") for i in range(100)]
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"))
    assert model["langs"] == ["de", "en", "it"]
    asked = spark.createDataFrame([(texts["de"],), (texts["it"],)], "text string")
    assert [r.nearest_lang for r in language.identify(asked, model).collect()] == ["de", "it"]


def test_leaks_without_an_id_are_dropped(spark, scratch):
    passage = " ".join(f"question{i}" for i in range(30))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, passage), (None, PROSE), (3, passage + PROSE), (3, PROSE), (4, None), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("own"))
    kept = corpus_pipeline.drop_leaks(spark, df, scratch)
    assert kept.columns == ["doc_id", "text", "row"]
    assert sorted(map(str, kept.collect())) == sorted(map(str, df.filter("text is null or text not like 'question%'").collect()))


def test_empty_tables(docs):
    none = docs.limit(0)
    for result in (quality.drop_rejected(none), simhash.near_duplicates(none), sharding.assign_shards(none, "doc_id", 4),
                   decontamination.find_passages(none, none.withColumnRenamed("doc_id", "item_id")),
                   scoring.score_documents(none, F.lit(True)),
                   mixing.mix_sources(none.withColumn("n", F.lit(1)), "source", "doc_id", "n", queries.SOURCE_WEIGHTS)):
        assert result.count() == 0
