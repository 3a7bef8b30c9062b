"""Groups of things that links hold together, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import run_folder


def connected_groups(links: DataFrame) -> DataFrame:
    """(member, first): every linked thing with the smallest one of its group, itself included.

    ``links`` has two columns of one type. Each round hangs the larger neighbours of every member
    onto its smallest one, then its smaller neighbours, so even long chains shrink to stars in a few
    rounds. Rounds are stored, so a lost executor costs one round at most. Rows with NULL link nothing.
    """
    spark, folder, number, before = links.sparkSession, run_folder(links.sparkSession, "groups"), 0, None
    links = links.toDF("a", "b").dropna()
    singles = links.filter("a = b").select(F.col("a").alias("member"), F.col("b").alias("first"))
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b")
    while True:
        rows, schema = links.distinct(), links.schema
        rows.write.parquet(f"{folder}/{number}")
        links, number = spark.read.schema(schema).parquet(f"{folder}/{number}"), number + 1
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            stars = links.select(F.col("a").alias("member"), F.col("b").alias("first"))
            centres = links.select(F.col("b").alias("member"), F.col("b").alias("first"))
            return stars.union(centres).distinct().union(singles.join(stars.union(centres), "member", "left_anti").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = small.union(least.select("a", F.col("m").alias("b"))).filter("a <> b")
