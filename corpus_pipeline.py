"""From raw documents to shuffled training shards.

Each stage takes (spark, docs, data_dir) and works on what the stage before kept.
data_dir holds `labels` for the quality classifier and `benchmark` for decontamination.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontamination import remove_passages
from strata.llm.mixing import repeat_documents
from strata.llm.near_copies import drop_near_copies
from strata.llm.quality import learn_quality, score_quality
from strata.llm.shards import shard_rows
from strata.llm.tables import stored

SHARDS = 24
LEAST_QUALITY = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from the labelled ones, doesn't reject."""
    model = learn_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_quality(docs, model, into="__quality").filter(F.col("__quality") >= LEAST_QUALITY).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group that shares four fifths of its five-word shingles."""
    return drop_near_copies(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without ten-word passages of benchmark items; n_chars follows the text."""
    clean = remove_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their share of 1.5 times the words."""
    return repeat_documents(docs)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their shard and slot in a global shuffle."""
    return shard_rows(docs, SHARDS, ["doc_id", "text"])


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", cut_benchmark_passages),
    ("source mix", mix_sources),
    ("shards", shuffle_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of data_dir; the result of each is stored before the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), "documents")
    return STAGES[-1][1](spark, docs, data_dir)
