"""Reproducible global shuffle of a corpus into equal shards.

Rows get global numbers, a keyed Feistel permutation moves each number to its
place in the shuffled corpus, and the place tells shard and slot. Nothing is
sorted by a random key, and both directions can be computed for any single row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.words import mix

ROUNDS = 6


class Permutation:
    """A keyed one-to-one mapping of 0 .. size - 1 onto itself.

    A balanced Feistel network permutes the next power of four; numbers that
    fall outside are sent through again until they land inside (cycle walking).
    """

    def __init__(self, size: int, seed: int = 0) -> None:
        self.size = size
        self.half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
        self.low = np.uint64((1 << int(self.half)) - 1)
        self.keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed) * np.uint64(ROUNDS + 1))

    def _once(self, x: np.ndarray, back: bool) -> np.ndarray:
        left, right = x >> self.half, x & self.low
        if back:
            for key in self.keys[::-1]:
                left, right = right ^ (mix(left ^ key) & self.low), left
        else:
            for key in self.keys:
                left, right = right, left ^ (mix(right ^ key) & self.low)
        return (left << self.half) | right

    def _walk(self, numbers: np.ndarray, back: bool) -> np.ndarray:
        out = self._once(np.asarray(numbers, dtype=np.uint64), back)
        while (outside := out >= np.uint64(self.size)).any():
            out[outside] = self._once(out[outside], back)
        return out.astype(np.int64)

    def place(self, numbers: np.ndarray) -> np.ndarray:
        """Where each row number goes."""
        return self._walk(numbers, back=False)

    def number(self, places: np.ndarray) -> np.ndarray:
        """Which row number is at each place."""
        return self._walk(places, back=True)


def number_rows(rows: DataFrame, keys: list[str], buckets: int = 4096) -> tuple[DataFrame, int]:
    """Rows with a global, gapless `row_number` from 0, and how many there are.

    Rows are numbered bucket by bucket of their keys' hash, so no task orders more
    than a bucket and the numbers don't depend on how the input is partitioned.
    Rows equal in all keys are numbered in any order among themselves. The
    driver sees one count for each bucket.
    """
    spark = rows.sparkSession
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    counts = {r[0]: r[1] for r in rows.groupBy(bucket.alias("b")).count().collect()}
    first, total = [], 0
    for b in sorted(counts):
        first.append((b, total))
        total += counts[b]
    starts = spark.createDataFrame(first, "__bucket int, __first long")
    order = Window.partitionBy("__bucket").orderBy(*keys)
    numbered = (rows.withColumn("__bucket", bucket)
                .withColumn("__rank", F.row_number().over(order))
                .join(F.broadcast(starts), "__bucket")
                .withColumn("row_number", F.col("__first") + F.col("__rank") - 1)
                .drop("__bucket", "__first", "__rank"))
    return numbered, total


def shard_rows(rows: DataFrame, shards: int, keys: list[str], seed: int = 0) -> DataFrame:
    """Rows with `shard` (0 to shards - 1) and `slot`, in an order shuffled by `seed`.

    Shard sizes differ by one row at most, and slots of a shard have no gaps.
    The same rows, keys and seed always give the same shuffle; columns named
    shard, slot or row_number are replaced. An empty table stays empty.
    """
    numbered, total = number_rows(rows.drop("shard", "slot", "row_number"), keys)
    permutation = Permutation(total, seed)

    @F.pandas_udf("long")
    def place(number: pd.Series) -> pd.Series:
        return pd.Series(permutation.place(number.to_numpy()))

    return (numbered.withColumn("__place", place("row_number"))
            .withColumn("shard", (F.col("__place") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("__place") / shards))
            .drop("__place", "row_number"))


def text_size(text: Column | str) -> Column:
    """Bytes that a text takes in a shard file: UTF-8 and an 8-byte length."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def document_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in a 24-shard training set of equal row counts."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", text_size("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return shard_rows(documents, 24, ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
