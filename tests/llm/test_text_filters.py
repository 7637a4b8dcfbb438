"""Line dedup, quality rules, language ID and URL rules against direct statements of what they compute."""

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerlens.llm import language_id, line_dedup, quality_rules, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = "This notice stands below every single article of the site"


def rows_of(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_repeated_lines_stay_in_the_last_document_only(spark):
    texts = {1: LONG, 2: f"  {LONG.upper()}\t", 3: f"own\n{LONG}\n{LONG}", 4: f"{LONG}\n", 5: f"a\n{LONG}\nb", 6: None, 7: "",
             8: "short\nshort", 9: "short"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("n_lines", F.lit("old"))
    got = rows_of(line_dedup.drop_repeated_lines(docs))
    assert {k: (r["text"], r["n_lines"], r["n_dropped"]) for k, r in got.items()} == {
        1: ("", 1, 1), 2: ("", 1, 1), 3: ("own", 3, 2), 4: ("", 2, 1), 5: (f"a\n{LONG}\nb", 3, 0), 6: ("", 1, 0), 7: ("", 1, 0),
        8: ("short\nshort", 2, 0), 9: ("short", 1, 0)}


def test_four_documents_are_too_few_and_ids_count_once(spark):
    docs = spark.createDataFrame([(k, LONG) for k in (1, 2, 3, 4, 4, None)], "doc_id long, text string")
    assert {r["n_dropped"] for r in line_dedup.drop_repeated_lines(docs).collect()} == {0}
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def statistics(text):
    words = WORD.findall(text or "")
    windows = collections.Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
    filled = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(filled) - len(set(filled)),
            len(covered))


def test_document_statistics_match_a_direct_count(spark):
    draw = random.Random(5)
    texts = [None, "", " \n\t", "a", "a b", "a b c a b c", "x x x x x", "é é | #", "\n\nq\nq\n"]
    texts += ["".join(draw.choice(["a", "b", " ", "\n", "c ", "| "]) for _ in range(draw.randrange(400))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = rows_of(quality_rules.document_statistics(docs))
    assert [tuple(got[i])[1:] for i in range(len(texts))] == [statistics(t) for t in texts]


def test_learned_rules_reject_symbol_tables_and_keep_prose(spark):
    draw = random.Random(2)
    prose = [" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(90)) for _ in range(240)]
    docs = spark.createDataFrame([(i, t if i % 3 else t.replace(" ", " | ")) for i, t in enumerate(prose)], "doc_id long, text string")
    labels = docs.where("doc_id < 180").select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality"))
    kept = {k: r["kept"] for k, r in rows_of(quality_rules.judge_quality(docs, labels)).items()}
    assert kept == {i: i % 3 > 0 for i in range(240)}
    unlabelled = quality_rules.judge_quality(docs, labels.limit(0))
    assert unlabelled.where("kept").count() == 240


def test_languages_of_new_texts(spark):
    known = {"en": "the cat and the dog went with them to that other house", "de": "der hund und die katze gingen nicht durch das haus",
             "fr": "les chiens et la maison que nous avons vue avec eux"}
    docs = spark.createDataFrame([(i, lang, text) for i, (lang, text) in enumerate([*known.items()] * 5)], "doc_id long, lang string, text string")
    models = language_id.train_languages(docs)
    new = {1: "und die hunde", 2: "that the other", 3: "avec la maison", 4: None, 5: "12 !", 6: "A", 7: "und die hunde"}
    got = rows_of(language_id.predict_languages(spark.createDataFrame([(k, None, t) for k, t in new.items()], docs.schema), models))
    assert [got[k]["lang_pred"] for k in (1, 2, 3, 4, 5, 7)] == ["de", "en", "fr", "und", "und", "de"]
    assert got[6]["lang_pred"] in known and all(0 <= r["score"] <= 1 for r in got.values())


def test_languages_that_share_a_script(spark):
    known = {"ru": "это было давно и мы его ещё не видели, когда они приехали", "uk": "це було давно і ми його ще не бачили, коли вони приїхали",
             "zh": "我们没有看见他们的房子，这个问题很难说", "ja": "私たちは彼らの家を見ていない、この問題は難しいです"}
    docs = spark.createDataFrame([(i, lang, text) for i, (lang, text) in enumerate([*known.items()] * 4)], "doc_id long, lang string, text string")
    new = {1: ("ru", "они его видели"), 2: ("uk", "вони його бачили"), 3: ("zh", "这个房子很难看"), 4: ("ja", "この家は彼らのです")}
    asked = spark.createDataFrame([(k, t) for k, (_, t) in new.items()] * 2, "doc_id long, text string")
    models = language_id.train_languages(docs)
    got = language_id.predict_languages(asked, models).collect()
    assert sorted((r["doc_id"], r["lang_pred"]) for r in got) == [(k, lang) for k, (lang, _) in new.items()]
    assert language_id.predict_languages(asked.limit(0), models).count() == 0
    none = language_id.predict_languages(asked, language_id.train_languages(docs.limit(0))).collect()
    assert {(r["lang_pred"], r["score"], r["accepted"]) for r in none} == {("und", 0.0, False)}


def direct_kneser_ney(texts, discount):
    """Probability of a run's last character after the others, straight from the definition."""
    runs = [collections.Counter()]
    for text in texts:
        padded = "    " + " ".join(re.findall("[a-z]+", text)) + " "
        runs[0].update(padded[i:i + 5] for i in range(len(padded) - 4))
    for _ in range(4):
        runs.append(collections.Counter(run[1:] for run in runs[-1]))
    characters = len(runs[-1]) + 1

    def p(run):
        if not run:
            return 1 / characters
        after = {r: n for r, n in runs[5 - len(run)].items() if r[:-1] == run[:-1]}
        if not after:
            return p(run[1:])
        return (max(after.get(run, 0) - discount, 0) + discount * len(after) * p(run[1:])) / sum(after.values())
    return p


def test_hashes_are_found_where_they_stand():
    rng = np.random.default_rng(2)
    for size, spread in ((0, 1 << 63), (1, 1 << 63), (5000, 1 << 63), (5000, 20_000)):
        hashes = np.unique(rng.integers(-spread, spread - 1, size))
        asked = np.concatenate([hashes, hashes + 1, rng.integers(-spread, spread - 1, 1000)])
        places = {h: k for k, h in enumerate(hashes.tolist())}
        found = language_id.find_hashes(asked, *language_id.hash_index(hashes))
        assert found.tolist() == [places.get(h, len(hashes)) for h in asked.tolist()]


def test_runs_of_texts_trained_on_are_not_counted_again(spark, monkeypatch):
    texts = [(k, lang, f"{words} {k}" * 3) for k, (lang, words) in enumerate([("en", "the cat and the dog"), ("fr", "le chat et le chien")] * 20)]
    docs = spark.createDataFrame([*texts, (90, None, "un chat noir"), (91, "en", None)], "doc_id long, lang string, text string")
    models = language_id.train_languages(docs)
    expected = language_id.predict_languages(docs, models).sort("doc_id").collect()
    counted, count_runs = [], language_id.count_runs
    monkeypatch.setattr(language_id, "count_runs", lambda rows: counted.append(rows.count()) or count_runs(rows))
    assert language_id.predict_languages(docs, models, trained=F.col("lang").isNotNull()).sort("doc_id").collect() == expected
    assert counted == [1 + models.sample.count()]


def test_cross_entropies_equal_the_definition(spark):
    draw = random.Random(1)
    texts = ["".join(draw.choice("aabbc d") for _ in range(60)) for _ in range(5)]
    counts = language_id.count_runs(spark.createDataFrame([("x", t) for t in texts], "lang string, text string"))
    models = language_id._models(counts)
    new = ["abc dab", "zab bca", "dd  aab cb"]
    docs = spark.createDataFrame([(i, None, t) for i, t in enumerate(new)], "doc_id long, lang string, text string")
    p = direct_kneser_ney(texts, language_id.DISCOUNT)
    assert sum(p("ab d" + c) for c in "abcd z") == pytest.approx(1)
    for block_runs in (1000, 3):
        got = {r["doc_id"]: r["entropies"][0] for r in language_id.cross_entropies(docs, models, block_runs).collect()}
        for i, text in enumerate(new):
            padded = "    " + " ".join(text.split()) + " "
            expected = [-math.log(p(padded[k:k + 5])) for k in range(len(padded) - 4)]
            assert got[i] == pytest.approx(sum(expected) / len(expected), rel=1e-5)


def test_url_rules_and_learned_verdicts(spark):
    urls = {1: "https://A.Example.org/es/x?q", 2: "http://example.org/en/12", 3: "http://x.org/", 4: "http://b.com/fr/1", 5: "http://b.com/de/1#a/b",
            6: None, 7: "no address", 8: "http://badexample.org", 9: "http://c.net/de/2", 10: "http://c.net/fr/2", 11: "http://c.net/de/2"}
    pages = spark.createDataFrame([(k, u, "<p>good cat</p>") for k, u in urls.items()], "page_id long, url string, html string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages).collect()}
    assert {k: r["rule"] for k, r in got.items()} == {1: "example.org/es/", 2: "example.org/en/1", 3: "org/", 4: "com/fr/", 5: "com/de/",
                                                     6: None, 7: None, 8: None, 9: None, 10: None, 11: None}
    assert (got[1]["host"], got[1]["path"], got[6]["host"], got[8]["path"]) == ("a.example.org", "/es/x", "", "")
    assert [got[k]["verdict"] for k in (1, 3, 5, 9, 10, 11)] == ["block", "allow", "block", "block", "allow", "block"]


def test_joined_names_are_split_by_word_counts(spark):
    texts = spark.createDataFrame([("good cat news good cat the cat",)] * 20, "text string")
    names = spark.createDataFrame([("goodcat",), ("catnews",), ("zq",), ("",), ("goodcat",)], "name string")
    got = {r["name"]: list(r["words"]) for r in url_filter.split_names(names, texts).collect()}
    assert got["goodcat"] == ["good", "cat"] and got["catnews"] == ["cat", "news"] and "".join(got["zq"]) == "zq" and len(got) == 3
