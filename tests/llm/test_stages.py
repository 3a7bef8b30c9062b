"""The operators that change or leave out documents keep all other columns, whatever their names."""

import pytest
from pyspark.sql import functions as F

from strata.llm import decontamination, mixing, near_copies, quality, shards

NAMES = ["score", "hits", "items", "n_words", "size", "copies", "target", "label", "n"]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: each of its own words, two of them equal, one that repeats a test item."""
    texts = [" ".join(f"word{i}x{k}" for k in range(80)) for i in range(12)] + [None, "", " ".join(f"test{k}" for k in range(12)) + " own words" * 20]
    rows = [(i, t, "ab"[i % 2], *(f"{n} {i}" for n in NAMES)) for i, t in enumerate([*texts, texts[3]])]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in NAMES))


def kept(rows):
    return all(r[n] == f"{n} {r.doc_id}" for r in rows for n in NAMES)


def test_columns_of_equal_names_stay(spark, docs):
    items = spark.createDataFrame([("i", " ".join(f"test{k}" for k in range(12)))], "item_id string, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(12)], "doc_id long, quality int")
    scored = quality.score_quality(docs, quality.learn_quality(docs, labels), into="__quality")
    stages = [scored.filter("__quality >= 0").select(*docs.columns), near_copies.drop_near_copies(docs),
              decontamination.remove_passages(docs, items), mixing.repeat_documents(docs), shards.shard_rows(docs, 3, ["doc_id", "text"])]
    for number, stage in enumerate(stages):
        rows = stage.collect()
        assert stage.columns[: len(docs.columns)] == docs.columns and rows and kept(rows), number
    assert stages[1].count() == 15
    assert stages[2].filter(F.col("text").contains("test")).count() == 0


def test_long_documents_take_part_in_the_fit(spark):
    """Made up: all labelled documents are longer than what the fit takes of each."""
    good, bad = "A plain sentence about the weather. " * 9000, "!!! <b>$$$</b> CLICK @@@ " * 12000
    docs = spark.createDataFrame([(i, (good, bad)[i % 2]) for i in range(8)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(8)], "doc_id long, quality int")
    scored = quality.score_quality(docs, quality.learn_quality(docs, labels)).select("doc_id", "score").collect()
    assert all((r.score > 0.5) == (r.doc_id % 2 == 0) for r in scored)
