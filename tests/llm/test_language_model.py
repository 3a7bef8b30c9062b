"""Scores of the n-gram model against a plain one made of dictionaries."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.llm import language_model

START, END = "<start>", "<end>"


class PlainModel:
    """Interpolated modified Kneser-Ney by its definition, for texts given as lists of words."""

    def __init__(self, texts, order):
        self.order = order
        self.vocabulary = {w for t in texts for w in [*t, END]}
        self.counts = {order: Counter(run for t in texts for run, _ in self.runs(t))}
        for k in range(order - 1, 0, -1):
            self.counts[k] = Counter(run[1:] for run in self.counts[k + 1])
        self.off = {}
        for k, counts in self.counts.items():
            of = Counter(counts.values())
            self.off[k] = language_model.discounts(*(of[n] for n in range(1, 5)))

    def runs(self, text):
        padded = [START] * (self.order - 1) + [*text, END]
        return [(tuple(padded[i : i + self.order]), padded[i + self.order - 1]) for i in range(len(text) + 1)]

    def chance(self, run):
        """Probability of the last word of a run after the others."""
        if not run:
            return 1 / (len(self.vocabulary) + 1)
        counts, off = self.counts[len(run)], self.off[len(run)]
        after = [n for other, n in counts.items() if other[:-1] == run[:-1]]
        if not after:
            return self.chance(run[1:])
        own = counts[run]
        left = sum(off[min(n, 3)] for n in after)
        return (own - off[min(own, 3)] + left * self.chance(run[1:])) / sum(after)


def texts_of(seed, count):
    random.seed(seed)
    words = [f"w{i}" for i in range(12)]
    return [random.choices(words, weights=range(12, 0, -1), k=random.randrange(9)) for _ in range(count)]


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_equal_a_plain_model(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 300)
    monkeypatch.setattr(language_model, "SHARD_BYTES", 400)
    learn, ask = texts_of(1, 120), [*texts_of(2, 30), ["new"], ["w1", "new", "w1"], []]
    plain = PlainModel(learn, order)
    docs = spark.createDataFrame([(i, " ".join(t), i < 120) for i, t in enumerate(learn + ask)], "doc_id long, text string, t boolean")
    for row in language_model.score_documents(docs, F.col("t"), order=order).collect():
        text = (learn + ask)[row.doc_id]
        assert row.score == pytest.approx(sum(math.log10(plain.chance(run)) for run, _ in plain.runs(text)))
        assert row.n_known == sum(w in plain.vocabulary for w in [*text, END]) and row.n_tokens == len(text) + 1


def test_probabilities_of_all_next_words_sum_to_one():
    plain = PlainModel(texts_of(1, 120), 3)
    for before in [(START, START), (START, "w1"), ("w0", "w1"), ("w11", "w11"), ("new", "w2"), ("new", "new")]:
        assert sum(plain.chance((*before, w)) for w in [*plain.vocabulary, "unseen"]) == pytest.approx(1)


def test_odd_rows_and_empty_tables(spark):
    schema = "doc_id long, text string, score string"
    odd = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (2, "", "x"), (None, "one " * 50_000, None), (3, " \n", "x")], schema)
    found = language_model.score_documents(odd, F.lit(True)).collect()
    assert sorted(r.n_tokens for r in found) == [1, 1, 1, 1, 50_001] and {r.train_tokens for r in found} == {50_005}
    assert {r.score for r in language_model.score_documents(odd, F.lit(None).cast("boolean")).collect()} == {0.0}
    assert language_model.score_documents(odd.limit(0), F.lit(True)).count() == 0
