"""Corpus operators on small rows, odd ones included, against plain definitions."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import (
    decontamination, fingerprints, language_model, languages, licenses, mixing, near_copies, private, quality, shards,
)

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()
SCHEMA = "doc_id long, text string, source string, score string"


@pytest.fixture(scope="module")
def odd(spark):
    """A NULL, an empty, a blank, a one-word and a very long text, copies, a near copy and a clashing column."""
    long = " ".join(WORDS[i * i % 17] + str(i) for i in range(30_000))
    base = " ".join(WORDS * 3 + [f"w{i}" for i in range(60)])
    rows = [(1, None, "a", "x"), (2, "", None, "x"), (3, " \n\t", "a", None), (4, "Word", "b", "x"), (5, long, "b", "x"),
            (6, base, "a", "x"), (7, base, None, "x"), (8, base + " more", "b", "x"), (9, "ÄÖ 中文 " + " ".join(WORDS), "a", "x")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_permutation_is_one_to_one_and_reversible():
    for size in (1, 2, 5, 64, 1000):
        p = shards.Permutation(size, seed=3)
        places = p.place(np.arange(size))
        assert sorted(places) == list(range(size))
        assert (p.number(places) == np.arange(size)).all()


def test_shards_have_equal_counts_and_no_gaps(odd, none):
    rows = shards.shard_rows(odd.union(odd), 4, ["doc_id", "text"]).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(4)}
    assert sorted(map(len, slots.values())) == [4, 4, 5, 5]
    assert all(s == list(range(len(s))) for s in slots.values())
    assert shards.shard_rows(none, 4, ["doc_id"]).count() == 0


def test_near_copies_are_grouped(odd, none):
    groups = {r.doc_id: r.component_id for r in near_copies.group_near_copies(odd).collect()}
    assert groups == {1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 6, 7: 6, 8: 6, 9: 9}
    kept = near_copies.drop_near_copies(odd.union(odd))
    assert kept.columns == odd.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 5, 6, 9]
    assert near_copies.group_near_copies(none).count() == 0


def test_likeliest_partners_are_few_and_among_all_pairs():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    members = []
    for node in range(60):
        own = base.copy()
        own[rng.choice(300, 15, replace=False)] = rng.integers(0, 1 << 63, 15, dtype=np.uint64)
        own = np.unique(own)
        members.append((node, len(own), node, True, 0, near_copies.signature(own)[2]))
    tile = pa.StructArray.from_arrays([pa.array(c) for c in zip(*members, strict=True)],
                                      names=["node", "n", "label", "home", "piece", "bits"])
    every = set(zip(*(x.tolist() for x in near_copies.possible(tile, 0.8, False, False)), strict=True))
    best = set(zip(*(x.tolist() for x in near_copies.possible(tile, 0.8, False, True)), strict=True))
    assert len(every) == 60 * 59 // 2
    assert best <= every and len(best) <= 60 and {n for pair in best for n in pair} == set(range(60))


def test_benchmark_passages_are_cut(spark, odd):
    items = spark.createDataFrame([(1, " ".join(WORDS[:12])), (2, None), (3, "Ünique, short!")], "item_id long, text string")
    text = "Before it. " + ", ".join(WORDS[:11]).upper() + " after it " * 9 + "ÜNIQUE? Ünique short."
    docs = spark.createDataFrame([(1, text), (2, None), (3, " ".join(WORDS[:9]))], "doc_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_passages(docs, items).collect()}
    assert [h.words for h in found[1].hits] == [11, 2] and sorted(found[1]["items"]) == ["1", "3"]
    assert not found[2].hits and not found[3].hits
    clean = {r.doc_id: r.text for r in decontamination.remove_passages(docs, items).collect()}
    assert clean == {1: "Before it. " + " after it " * 9 + "ÜNIQUE? .", 2: None, 3: " ".join(WORDS[:9])}
    assert decontamination.find_passages(odd, items.limit(0)).filter("size(hits) > 0").count() == 0


def test_mix_reaches_its_targets(spark, none):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") * 7919 % 400).alias("size"),
                                    F.when(F.col("id") % 3 > 0, F.lit("big")).alias("source"))
    mix = mixing.mixed_sources(docs, ["doc_id"])
    for r in mix.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("n"), F.first("target").alias("t")).collect():
        assert abs(r.n - r.t) <= 0.01 * r.t
    assert {r[0] for r in mix.select("copies").distinct().collect()} <= {0, 1, 2}
    lengths = mix.groupBy(mixing.length_class("size").alias("c")).agg(
        F.sum(F.col("size") * F.col("copies")).alias("n"), F.sum("size").alias("all")).filter("c >= 5").collect()
    assert len(lengths) == 4 and all(abs(r.n - 1.5 * r["all"]) <= 0.01 * 1.5 * r["all"] for r in lengths)
    assert mixing.share_out({"a": 100, "b": 100, None: 100}, 450) == {"a": 200.0, "b": pytest.approx(250 / 3), None: pytest.approx(500 / 3)}
    assert mixing.repeat_documents(none).count() == 0


def test_lengths_are_balanced_across_unlike_sources(spark, monkeypatch):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 3 == 1, "b").alias("source"),
        F.when(F.col("id") % 3 == 0, F.col("id") * 7919 % 90 + 10).otherwise(F.col("id") * 7919 % 400 + 10).alias("size"))

    def misses():
        mix = mixing.mixed_sources(docs, ["doc_id"])
        taken = F.sum(F.col("size") * F.col("copies")).alias("n")
        sources = mix.groupBy("source").agg(taken, F.first("target").alias("t")).collect()
        lengths = mix.groupBy(mixing.length_class("size")).agg(taken, (1.5 * F.sum("size")).alias("t")).collect()
        return tuple(max(abs(r.n / r.t - 1) for r in rows) for rows in (sources, lengths))

    balanced = misses()
    assert max(balanced) <= 0.01
    monkeypatch.setattr(mixing, "tilted_rates", lambda rows, *_, **__: rows.withColumn("rate", F.lit(1.0)))
    assert min(misses()) > 0.1


def test_private_data_is_confirmed_by_checksums(spark, odd):
    # made up for the test; the card and account numbers are public examples
    text = "Ä mail a.b@x.example.org, card 4111 1111 1111 1111 or 4111 1111 1111 1112, 10.0.0.256 10.0.0.7 +1 (555) 010-9999 GB82 WEST 1234 5698 7654 32"
    docs = spark.createDataFrame([(text,), (None,), ("7" * 50_000,), ("1 " * 20_000,)], "text string")
    found = [[(s.kind, text[s.first : s.last]) for s in r.private_data] for r in private.find_private(docs).collect()]
    assert found == [[("email", "a.b@x.example.org"), ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111"),
                      ("phone", "+1 (555) 010-9999"), ("iban", "GB82 WEST 1234 5698 7654 32")], [], [], []]
    assert private.find_private(odd).filter("size(private_data) > 0").count() == 0


def test_many_spans_equal_a_plain_search(spark):
    # made up for the test
    random.seed(4)
    parts = ["a.b@x.example.org", "10.0.0.7", "10.0.0.999", "+1 (555) 010-9999", "4111 1111 1111 1111", "Ä中", "mail", "call", "x" * 30]
    texts = [" , ".join(random.choices(parts, k=k)) for k in (1, 63, 64, 65, 129, 20_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    context = {"email": "mail|contact|write", "ip": r"\bip\b|address|host|server", "phone": "phone|tel|call|mobile|fax"}
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
             "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    for row in private.find_private(docs, kinds=tuple(plain)).collect():
        text = texts[row.n]
        expected = [(kind, m.start(), m.end(), bool(re.search(context[kind], text[max(0, m.start() - 40) : m.start()], re.I)))
                    for kind, pattern in plain.items() for m in re.finditer(pattern, text) if not m[0].endswith(".999")]
        assert [(s.kind, s.first, s.last, s.score > private.CERTAINTY[s.kind]) for s in row.private_data] == expected


def test_account_numbers_end_where_their_country_says(spark):
    # made up for the test around public example numbers
    german, british, norwegian = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947"
    texts = [f"{german} Please pay", f"{german} BIC COBADEFFXXX", f"{british} 2024 {norwegian} A", f"{german}1", "DE88" + german[4:]]
    docs = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    found = {r.n: [r.text[s.first : s.last] for s in r.private_data] for r in private.find_private(docs, kinds=("iban",)).collect()}
    assert found == {0: [german], 1: [german], 2: [british, norwegian], 3: [], 4: []}


def test_fingerprints_merge_and_estimate(spark, odd):
    s = fingerprints.sketch
    pair = spark.createDataFrame([(" ".join(f"a{i}" for i in range(2000)), " ".join(f"a{i}" for i in range(1000, 3000)))], "a string, b string")
    row = pair.select(fingerprints.resemblance(s(F.col("a")), s(F.col("b"))), fingerprints.containment(s(F.col("a")), s(F.col("b"))),
                      fingerprints.distinct_shingles(s(F.col("a")))).first()
    assert abs(row[0] - 1 / 3) < 0.15 and abs(row[1] - 0.5) < 0.2 and abs(row[2] - 1996) < 600
    assert [r[0] for r in odd.orderBy("doc_id").select(F.size(s(F.col("text")))).collect()][:4] == [0, 0, 0, 1]
    after = {r.doc_id: r.next_doc_id for r in fingerprints.with_next(odd, "doc_id", ["doc_id"]).collect()}
    assert after == {i: i - 1 or 9 for i in range(1, 10)}


def test_seen_words_are_likelier_than_unseen_ones(spark, odd):
    learn = [(i, " ".join(WORDS[(i * k) % 9] for k in range(1, 30)), True) for i in range(40)]
    ask = [(100 + i, w, False) for i, w in enumerate([*WORDS[:9], "unseen", ""])]
    rows = language_model.score_documents(spark.createDataFrame(learn + ask, "doc_id long, text string, t boolean"), F.col("t")).collect()
    score = {r.doc_id: r for r in rows}
    assert all(r.score < 0 and r.train_tokens == 40 * 30 for r in rows)
    assert score[109].n_known == 1 and score[109].score < score[100].score
    assert language_model.score_documents(odd, F.lit(True)).count() == 9


def test_languages_and_unknown_texts(spark, odd, none):
    docs = spark.createDataFrame([(1, "the thing that they think", "en"), (2, "der schnelle und schöne", "de"), (3, None, "de")],
                                 "doc_id long, text string, lang string")
    names, vectors = languages.learn_languages(docs)
    rows = languages.identify_languages(docs.union(odd.selectExpr("doc_id + 10", "text", "source")), names, vectors).collect()
    found = {r.doc_id: r.lang_pred for r in rows}
    assert (found[1], found[2], found[3], found[12], found[13]) == ("en", "de", "und", "und", "und")
    assert languages.identify_languages(odd, *languages.learn_languages(docs.limit(0))).filter("lang_pred <> 'und'").count() == 0


def test_quality_learns_from_passages(spark, odd, none):
    good = [(i, " ".join(WORDS[(i + k * k) % 20] for k in range(120)), 1) for i in range(60)]
    bad = [(100 + i, good[i][1] + " !!" * 60, 0) for i in range(60)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    model = quality.learn_quality(docs.filter("doc_id % 3 > 0").drop("quality"), docs)
    wrong = quality.score_quality(docs.filter("doc_id % 3 = 0"), model).filter("(score >= 0.3) <> (quality = 1)")
    assert wrong.count() == 0
    assert quality.score_quality(odd, model).filter("score between 0 and 1").count() == 9
    assert quality.learn_quality(docs.drop("quality"), docs.limit(0)) is None


def test_license_notices_with_small_changes(spark, odd):
    text = "x Ä released under the mit LICENSE y. This program is free software: you can now redistribute it and/or modify it under " \
           "terms of the GNU General Public License as published by the Free Software Foundation. All rights are reserved."
    docs = spark.createDataFrame([(text,), (None,)], "text string")
    found = [(n.license, text[n.first : n.last][:8]) for n in licenses.find_notices(docs).first().notices]
    assert found == [("MIT", "released"), ("GPL", "This pro")]
    assert licenses.find_notices(odd).filter("size(notices) > 0").count() == 0


def test_words_that_change_a_license_change_its_name(spark):
    free = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by " \
           "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    work = "This work is licensed under a Creative Commons {} License."
    texts = {
        work.format("Attribution 4.0 International"): "CC-BY-4.0",
        work.format("Attribution-NonCommercial 4.0 International"): "CC-BY-NC-4.0",
        work.format("Attribution-NoDerivatives 4.0 International"): "CC-BY-ND-4.0",
        work.format("Attribution-ShareAlike 3.0 Unported"): "CC-BY-SA-3.0",
        "Licensed under CC BY-NC-ND 4.0.": "CC-BY-NC-ND-4.0",
        free.format("General Public License"): "GPL-3.0-or-later",
        free.format("Affero General Public License"): "AGPL-3.0-or-later",
    }
    found = licenses.find_notices(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r.text: [n.license for n in r.notices] for r in found} == {t: [name] for t, name in texts.items()}


def test_whole_license_texts_are_one_notice():
    index = licenses.Index(licenses.NOTICES)
    for name in ("Apache-2.0", "GPL-2.0", "GPL-3.0", "MPL-2.0", "MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "Zlib", "Unlicense"):
        words = licenses.words_of(licenses.NOTICES[name][-1])
        half = len(words) // 2
        added = licenses.words_of("some words put in by hand that are not in the text")
        text = np.concatenate([added, words[:half], added, words[half:], added])
        ((found, coverage, _, first, end),) = licenses.notices_in(text, index, 0.8)
        assert (found, first, end) == (name, len(added), len(text) - len(added)) and coverage > 0.9
    affero = licenses.NOTICES["GPL-3.0"][-1].replace("GNU General", "GNU Affero General")
    assert "GPL-3.0" not in [n[0] for n in licenses.notices_in(licenses.words_of(affero), index, 0.8)]
