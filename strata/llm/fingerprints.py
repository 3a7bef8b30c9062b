"""Document fingerprints: bottom-k sketches of word shingles.

A fingerprint is the `k` smallest hashes of a text's distinct shingles. Fingerprints
of parts merge into that of the whole, and two of them estimate how much two texts
have in common. All of it is SQL expressions over arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
#: Ranges of ids in which neighbours are looked up; their borders come from quantiles.
RANGES = 1024


def sketch(text: Column, k: int = SKETCH_SIZE) -> Column:
    """The k smallest shingle hashes of a text in order, case of letters ignored.

    A text of fewer words than a shingle, but not none, is one shingle. NULL and
    wordless texts have an empty sketch.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.aggregate(
        F.array(F.transform(words, lambda w: F.xxhash64(w))), F.array().cast("array<bigint>"),
        lambda _, h: F.slice(F.array_sort(F.array_distinct(F.transform(
            F.when(F.size(h) > 0, F.sequence(F.lit(0), F.greatest(F.size(h) - SHINGLE_WORDS, F.lit(0))))
            .otherwise(F.array().cast("array<int>")),
            lambda i: F.xxhash64(*(F.get(h, i + n) for n in range(SHINGLE_WORDS)))))), 1, k))


def merged(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of two texts' shingles together."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, k)


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """About how many distinct shingles a sketch stands for; exact below k."""
    share = (F.element_at(a, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """About which share of all shingles of two texts both have (0 to 1); 1 if neither has any."""
    return F.aggregate(F.array(merged(a, b, k)), F.lit(0.0), lambda _, u: F.when(F.size(u) == 0, 1.0).otherwise(
        F.size(F.array_intersect(F.array_intersect(u, a), b)) / F.size(u)))


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """About which share of the first text's shingles the second has too (0 to 1)."""
    together = distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(
        F.least(F.lit(1.0), resemblance(a, b, k) * together / distinct_shingles(a, k)))


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Rows with `next_<column>`: each column's value in the row of the next smaller key; the last row's next is the first.

    Keys are whole numbers without repeats. Rows are dealt into ranges of keys, and every
    range also gets the first row of the one after it, so no task orders all rows.
    """
    edges = rows.agg(F.percentile_approx(key, [i / RANGES for i in range(1, RANGES)], 10 * RANGES)).first()[0] or []
    borders = F.array(*(F.lit(e) for e in sorted(set(edges)))).cast("array<bigint>")
    number = F.size(F.filter(borders, lambda e: e < F.col(key))) if edges else F.lit(0)
    dealt = rows.withColumns({"__range": number, "__guest": F.lit(False)})
    tops = sorted(((r[0], r[1]) for r in dealt.groupBy("__range").agg(F.max(key)).collect()), reverse=True)
    if not tops:
        return rows.withColumns({f"next_{c}": F.col(c) for c in columns})
    seats = rows.sparkSession.createDataFrame(
        [(top, host) for (host, _), (_, top) in zip(tops, tops[1:] + tops[:1], strict=True)], "__top long, __host int")
    guests = (rows.join(F.broadcast(seats), F.col(key) == F.col("__top"))
              .withColumns({"__range": F.col("__host"), "__guest": F.lit(True)}).drop("__top", "__host"))
    down = Window.partitionBy("__range").orderBy("__guest", F.desc(key))
    return (dealt.unionByName(guests).withColumns({f"next_{c}": F.lead(c).over(down) for c in columns})
            .filter(~F.col("__guest")).drop("__range", "__guest"))


def edited(text: Column, following: Column) -> Column:
    """The text with its second half replaced by as many characters from the start of another."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(following, F.lit(1), half))


def document_fingerprints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and of a half-replaced copy, and how alike the sketches find them."""
    documents = (spark.read.parquet(f"{data_dir}/documents.parquet")
                 .select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    rows = with_next(documents.withColumn("sketch", sketch(F.col("text"))), "doc_id", ["text", "sketch"])
    rows = (rows.withColumn("edited", edited(F.col("text"), F.col("next_text")))
            .select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                    "sketch", "next_sketch", sketch(F.col("edited")).alias("edited_sketch")))
    text = lambda s: F.concat_ws("", F.transform(s, lambda h: F.lpad(F.hex(h), 16, "0")))
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", text("sketch").alias("fingerprint"),
        text("edited_sketch").alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
        distinct_shingles(F.col("sketch")).alias("n_shingles"))
