"""Language identification, quality filters, mixing and URL rules on small tables and held-out rows."""

from __future__ import annotations

import random

import duckdb
import numpy as np

from helpers import documents, empty
from quillspark.llm import domain_mixing as dm
from quillspark.llm import language_id as li
from quillspark.llm import quality_model as qm
from quillspark.llm import quality_rules as qr
from quillspark.llm.tokens import hashed_tokens
from quillspark.llm.url_filter import URL_VERDICTS_SQL, url_verdicts

SYLLABLES = {"en": "the ing er th and wh sh ly".split(), "de": "ein sch ung ch keit ö der zu".split()}


def prose(rnd, lang, words=80):
    return " ".join("".join(rnd.choices(SYLLABLES[lang], k=rnd.randint(1, 3))) for _ in range(words))


def test_code_lengths_follow_escape_method_c():
    trees = li.train({"x": ["ab"], "y": ["\n"]})
    # The context "\n\n" was seen once, followed by "a": the byte costs 1/2, any other escapes with 1/2.
    first = trees.code_lengths(b"a")[trees.languages.index("x")]
    assert np.isclose(first, 1.0)
    # "b" after "\n\n": escape; "\n" was followed by "a" and "\n"-free text only, escape; then the bytes a, b.
    assert trees.code_lengths(b"b")[0] > first


def test_languages_of_new_texts(spark):
    rnd = random.Random(1)
    rows = [(i, prose(rnd, lang), lang) for i, lang in enumerate(["en", "de"] * 60)] + [(200, "123 !", "en"), (201, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in li.identify(docs, li.fit(docs.where("doc_id < 60"))).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows[60:-2])
    assert (found[200]["lang_pred"], found[201]["lang_pred"]) == ("und", "und")
    odd = documents(spark)
    assert li.identify(odd, li.fit(odd)).count() == odd.count()
    assert {r["lang_pred"] for r in li.identify(odd, li.fit(empty(odd))).collect()} == {"und"}


def test_copies_do_not_fill_the_sample(spark):
    rows = [("b" * (i % 20 + 1) if i < 40 else f"c{i % 3}", "en") for i in range(400)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert np.array_equal(li.fit(docs, 23).bits, li.fit(docs.distinct(), 23).bits)
    found = dm.fit_classifier(docs.withColumnRenamed("lang", "domain"), ["en", "de"], 23)
    texts = list({t for t, _ in rows})
    assert np.array_equal(found.log_likelihood, dm.train({"en": texts, "de": []}).log_likelihood)


def test_tokens_do_not_depend_on_neighbours():
    texts = ["", "a b", "x\x00y", "w" * 3_000_000, "a  b\n", "end!!"]
    together, alone = hashed_tokens(texts, 20), [hashed_tokens([t], 20)[0] for t in texts]
    assert [len(t) for t in together][:3] == [0, 2, 2] and len(together[5]) == 2
    assert all(a.tolist() == b.tolist() for a, b in zip(together[:3] + together[4:], alone[:3] + alone[4:]))
    assert together[1].tolist() == together[4].tolist()


def test_quality_is_learned(spark):
    rnd = random.Random(2)
    rows = [(i, prose(rnd, "en") if i % 3 else prose(rnd, "en").replace(" ", "## "), int(i % 3 > 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = qm.fit(docs.select("doc_id", "text"), docs.where("doc_id < 200").select("doc_id", "quality"))
    found = {r["doc_id"]: r["score"] for r in qm.score(docs, model).collect()}
    assert all((found[i] >= 0.3) == bool(q) for i, _, q in rows[200:])
    assert qm.keep_good(docs, model, 0.3).where("doc_id >= 200").count() == sum(q for *_, q in rows[200:])
    odd = documents(spark)
    assert qm.score(odd, model).where("score between 0 and 1").count() == odd.count()
    assert qm.keep_good(odd, model, 0.0).columns == odd.columns
    unlearned = qm.fit(empty(odd), empty(docs).select("doc_id", "quality"))
    assert {r["score"] for r in qm.score(odd, unlearned).collect()} == {0.5}


def test_counts_of_one_text():
    text = "a b c d e x\nsame #1\nsame #1\n \n \na b c d e"
    assert qr.text_counts(text) == (15, 23, 2, 1, 10)
    assert qr.text_counts("") == (0, 0, 0, 0, 0) and qr.text_counts("w " * 9)[4] == 9


def test_probabilities_sum_to_one():
    rnd = random.Random(3)
    codes = np.concatenate([qr.gram_codes(prose(rnd, "en")) for _ in range(40)])
    grams, counts = np.unique(codes, return_counts=True)
    model = qr.estimate({"en": (grams, counts)})
    for context in [0, int(grams[5]) >> 5, (1 << 15) - 1]:
        assert np.isclose(np.exp2(-model.bits(0, (context << 5) + np.arange(32))).sum(), 1.0)


def test_rules_reject_odd_texts_only(spark):
    rnd = random.Random(4)
    texts = [prose(rnd, "en") for _ in range(200)] + ["".join(rnd.choices("|~^=qxz", k=900)).replace("q", " ")] + ["too short"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'en' lang")
    assert {r["doc_id"] for r in qr.judge(docs).where("not kept").collect()} == {200, 201}
    assert qr.keep_good(docs).count() == 200
    odd = documents(spark)
    assert qr.judge(odd).count() == odd.count() and qr.keep_good(odd).columns == odd.columns
    assert qr.judge(empty(odd)).collect() == []


def test_copies_do_not_narrow_the_bounds(spark):
    rnd = random.Random(6)
    texts = [prose(rnd, "en") for _ in range(60)]
    rows = texts + [texts[0]] * 240 + [""] * 400  # one text in 80 % of the rows that are not empty
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").selectExpr("*", "'en' lang")
    assert {r["doc_id"] for r in qr.judge(docs).where("kept").collect()} == set(range(300))


def test_texts_wholly_in_another_language_are_rejected(spark):
    rnd = random.Random(9)
    rows = [(prose(rnd, lang, 300), lang) for lang in ["en", "de"] * 60]
    rows += [(prose(rnd, "de", 300), "en"), (prose(rnd, "en", 250) + " " + prose(rnd, "de", 50), "en")]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in qr.judge(docs).where("not kept").collect()} == {120}


def test_ordinary_words_in_odd_order_are_rejected(spark):
    rnd = random.Random(7)
    texts = []
    for signs in ("abcdefghijklmnop", "αβγδεζηθικλμνξοπ", map(chr, range(0x4E00, 0x4F90))):  # made-up languages
        signs = list(signs)
        words = ["".join(rnd.choices(signs, k=4)) for _ in range(150)]
        follows = {w: rnd.sample(words, 8) for w in words}
        for _ in range(80):
            text = [rnd.choice(words)]
            while len(text) < 200:
                text.append(rnd.choice(follows[text[-1]]))
            texts.append(text)
        texts.append(rnd.sample(text, len(text)))
    docs = spark.createDataFrame([(i, " ".join(t), "abc"[i // 81]) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in qr.judge(docs).where("not kept").collect()} == {80, 161, 242}


def test_mixture_meets_its_targets(spark):
    rnd = random.Random(5)
    rows = [(i, prose(rnd, "en" if i % 4 else "de"), "en" if i % 4 else "de") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    classifier = dm.fit_classifier(docs, ["en", "de"])
    found = dm.document_rates(docs, classifier, {"en": 0.6, "de": 0.4}).collect()
    totals = {d: sum(r["rate"] * r["n_tokens"] * r["membership"][d] for r in found) for d in ("en", "de")}
    assert abs(totals["de"] / sum(totals.values()) - 0.4) < 1e-4
    assert all(r["copies"] in (int(r["rate"]), int(r["rate"]) + 1) for r in found)
    assert dm.mix(docs, classifier, {"en": 0.6, "de": 0.4}).count() == sum(r["copies"] for r in found)
    odd = documents(spark)
    assert dm.document_rates(odd, classifier, {"en": 0.6, "de": 0.4}).count() == odd.count()
    assert dm.mix(empty(odd), classifier, {"en": 0.6, "de": 0.4}).collect() == []


def test_mixture_drops_nothing_if_domains_overlap(spark):
    rnd = random.Random(8)
    rows = [(i, prose(rnd, "en", 200), "en") for i in range(300)] + [(i, prose(rnd, "de", 200), "de") for i in range(300, 400)]
    both = [(i, prose(rnd, "en", 200) + " " + prose(rnd, "de", 200), None) for i in range(400, 600)]
    docs = spark.createDataFrame(rows + both, "doc_id long, text string, domain string")
    found = dm.document_rates(docs, dm.fit_classifier(docs, ["en", "de"]), {"en": 0.6, "de": 0.4}).collect()
    totals = {d: sum(r["rate"] * r["n_tokens"] * r["membership"][d] for r in found) for d in ("en", "de")}
    assert abs(totals["de"] / sum(totals.values()) - 0.4) < 1e-4
    assert min(r["copies"] for r in found) == 1


def test_url_verdicts_match_sql(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/de/", "block"),
             ("a.com", "/d", "allow"), ("b.com", "", "block")]
    urls = ["http://Example.ORG/en/12", "https://m.example.org/es/?q=/", "http://example.org", "http://x.org/", "a://b://org/x",
            "http://a.com/de/x", "http://b.com?x", "http://evilb.com/", "http://com/de/", "example.org/es/", "", None,
            "http://org:80/x", "http://x.b.com#/de/", "http://x.b.com#/de/", "http://.com/de/\n?"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = url_verdicts(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    con = duckdb.connect()
    con.execute("create table pages (page_id bigint, url varchar)")
    con.executemany("insert into pages values (?, ?)", list(enumerate(urls)))
    con.execute("create table rules (host varchar, path varchar, verdict varchar)")
    con.executemany("insert into rules values (?, ?, ?)", rules)
    assert sorted(map(tuple, found.collect())) == sorted(con.execute(URL_VERDICTS_SQL).fetchall())
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert {r["verdict"] for r in url_verdicts(pages, none).collect()} == {"allow"}
    assert url_verdicts(empty(pages), none).collect() == []
