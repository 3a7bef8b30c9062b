"""Mixing corpus sources to target sizes by entropy balancing.

Among all ways to repeat or drop documents that meet the targets, entropy
balancing takes the one closest to the corpus as it is. Its solution tilts every
document's rate by exp(lambda) of the groups it belongs to; Newton steps find the
lambdas from sums that Spark takes over all documents. Rates then become whole
copies.
"""

from __future__ import annotations

from itertools import cycle

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tables import stored

#: Rates are added up as whole multiples of this, so sums don't depend on their order.
RATE_UNIT = 1 << 20
#: Shares of a group's words by which its longest, its middle and its short documents are told apart.
LEVELS = (0.5, 0.875)

#: How far the words of a length class may miss their target, as a share, for each unit of its tilt.
SOFTNESS = 0.001


def length_class(size: str) -> Column:
    """Documents whose sizes lie between two powers of two."""
    return F.floor(F.log2(F.col(size) + 1)).cast("int")


def word_count(text: str) -> Column:
    """Words between white space; none in NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def with_group_values(rows: DataFrame, column: str, values: dict, name: str) -> DataFrame:
    """Rows with each group's value; one row for each group is broadcast. NULL is a group."""
    kind = rows.schema[column].dataType
    table = rows.sparkSession.createDataFrame(
        [(k, float(v)) for k, v in values.items()], f"__key {kind.simpleString()}, `{name}` double")
    return rows.join(F.broadcast(table), F.col(column).eqNullSafe(F.col("__key")), "left").drop("__key")


def tilted_rates(rows: DataFrame, targets: dict[str, dict], size: str = "size", soft: dict[str, float] | None = None,
                 most: float = 2.0, tolerance: float = 1e-5, steps: int = 100) -> DataFrame:
    """Rows with `rate`, how often each is to be taken so that groups reach their target sizes.

    targets: for each grouping column, the target size of each of its values;
    values without a target are dropped (rate 0). Several columns must agree in
    their total. No rate is above `most`. Columns may ask for what can't be had at
    once: those in `soft` then give way, by about their number as a share of the target.
    The driver holds one number for each group, never a document.
    """
    cells = stored(rows.groupBy(*targets).agg(F.sum(size).cast("double").alias("mass")), "cells")
    wanted = [(c, v, float(t)) for c, of in targets.items() for v, t in of.items() if t > 0]
    at = {(c, v): i for i, (c, v, _) in enumerate(wanted)}
    goal = np.array([t for *_, t in wanted])
    give = np.array([(soft or {}).get(c, 0.0) * t for c, _, t in wanted])
    highest = float(np.log(most))

    def rated(frame: DataFrame, tilt: np.ndarray) -> DataFrame:
        exponent = F.lit(0.0)
        for c in targets:
            frame = with_group_values(frame, c, {v: tilt[i] for (k, v), i in at.items() if k == c}, f"__{c}")
            exponent = exponent + F.col(f"__{c}")
        return (frame.withColumn("tilt", exponent)
                .withColumn("rate", F.when(exponent.isNull(), 0.0).otherwise(F.exp(F.least(exponent, F.lit(highest)))))
                .drop(*(f"__{c}" for c in targets)))

    best, step, lowest = np.zeros(len(wanted)), np.zeros(len(wanted)), np.inf
    for _ in range(steps):
        tilt = best + step
        total, bend = give * tilt, np.diag(give)
        dual = give @ tilt**2 / 2 - goal @ tilt
        taken = F.col("mass") * F.col("rate")
        sums = rated(cells, tilt).filter("mass > 0 AND tilt IS NOT NULL").groupBy(*targets).agg(
            F.sum(taken).alias("taken"), F.sum(F.when(F.col("tilt") < highest, taken).otherwise(0.0)).alias("free"),
            F.sum(taken * (1 + F.greatest(F.col("tilt") - highest, F.lit(0.0)))).alias("dual"))
        for row in sums.collect():
            own = [at[c, row[c]] for c in targets]
            total[own] += row["taken"]
            bend[np.ix_(own, own)] += row["free"]
            dual += row["dual"]
        if dual > lowest + 1e-12 * abs(lowest) and np.abs(step).max() > 1e-9:
            step = step / 2
            continue
        best, lowest, off = tilt, dual, goal - total
        if np.abs(off).max(initial=0.0) <= tolerance * max(goal.sum(), 1.0):
            break
        step = np.clip(np.linalg.lstsq(bend, off, rcond=1e-12)[0], -30, 30)
    return rated(rows, best).drop("tilt")


def copies_from_rates(rows: DataFrame, group: str, key: list[str], size: str = "size", most: int = 2) -> DataFrame:
    """Rows with `copies`, a whole number for each `rate`, so that groups still get the sizes that their rates give.

    Documents of a group stand in order of length, and copies fall where the
    running sum of rates passes a whole number. Long documents are rounded first;
    the rates of shorter ones make up for what that left. No row gets more than
    `most` copies. Rows of size 0 are kept once.
    """
    band = F.floor(F.log2(F.col(size) + 1) * 4).cast("int")
    rows = rows.withColumn("__band", band).withColumn("__part", F.pmod(F.xxhash64(*key), F.lit(64)).cast("int"))
    sums = rows.filter(F.col(size) > 0).groupBy(group, "__band").agg(
        F.sum(F.col(size) * F.col("rate")).alias("mass")).collect()
    expected: dict = {}
    level_of: dict = {}
    for g in {r[0] for r in sums}:
        bands = sorted(((r[1], r["mass"]) for r in sums if r[0] == g), reverse=True)
        whole, before = sum(m for _, m in bands), 0.0
        for b, mass in bands:
            level = sum(before >= share * whole for share in LEVELS)
            level_of[g, b] = level
            expected[g, level] = expected.get((g, level), 0.0) + mass
            before += mass
    spark, kind = rows.sparkSession, rows.schema[group].dataType.simpleString()
    taken = dict.fromkeys({g for g, _ in level_of}, 0.0)
    whole_of = {g: sum(expected.get((g, n), 0.0) for n in range(len(LEVELS) + 1)) for g in taken}
    done = []
    for level in range(len(LEVELS) + 1):
        members = [(g, b) for (g, b), n in level_of.items() if n == level]
        if not members:
            continue
        left = {g: sum(expected.get((g, n), 0.0) for n in range(level, len(LEVELS) + 1)) for g in taken}
        factor = {g: max(0.0, whole_of[g] - taken[g]) / left[g] if left[g] else 0.0 for g in taken}
        table = spark.createDataFrame([(g, b, float(factor[g])) for g, b in members],
                                      f"__group {kind}, __of int, __factor double")
        part = (rows.filter(F.col(size) > 0)
                .join(F.broadcast(table), F.col(group).eqNullSafe(F.col("__group")) & (F.col("__band") == F.col("__of")))
                .withColumn("__units", F.round(F.least(F.col("rate") * F.col("__factor"), F.lit(float(most)))
                                               * RATE_UNIT).cast("long")))
        part = stored(running_copies(part, group, key).drop("__group", "__of", "__factor", "__units"), f"level-{level}")
        for row in part.groupBy(group).agg(F.sum(F.col(size) * F.col("copies")).alias("n")).collect():
            taken[row[0]] += row["n"]
        done.append(part)
    out = rows.filter(F.col(size) == 0).withColumn("copies", F.lit(1).cast("long"))
    for part in done:
        out = out.unionByName(part)
    return out.drop("__band", "__part")


def running_copies(rows: DataFrame, group: str, key: list[str]) -> DataFrame:
    """A copy wherever the running sum of `__units` over a group passes a whole number.

    The sum runs over small parts of the group, each starting where the ones before
    it end, so a group of any size is dealt out over many tasks.
    """
    parts = rows.groupBy(group, "__band", "__part").agg(F.sum("__units").alias("__sum"))
    before = Window.partitionBy(group).orderBy(F.desc("__band"), "__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(F.col(group).alias("__g"), F.col("__band").alias("__b"), F.col("__part").alias("__p"),
                          F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__start"))
    within = (Window.partitionBy(group, "__band", "__part").orderBy(F.xxhash64(*key), *key)
              .rowsBetween(Window.unboundedPreceding, 0))
    end = F.col("__start") + F.col("__end") + RATE_UNIT // 2
    copies = F.floor(end / RATE_UNIT) - F.floor((end - F.col("__units")) / RATE_UNIT)
    return (rows.withColumn("__end", F.sum("__units").over(within))
            .join(starts, F.col(group).eqNullSafe(F.col("__g")) & (F.col("__band") == F.col("__b"))
                  & (F.col("__part") == F.col("__p")))
            .withColumn("copies", copies).drop("__end", "__g", "__b", "__p", "__start"))


def share_out(sizes: dict, total: float, weights: tuple[float, ...] = (3, 1, 2), most: float = 2.0) -> dict:
    """Targets for groups that share `total` by repeating weights, none above `most` times its size.

    Groups are taken by code point, NULL last. What a group can't take goes to the others by weight.
    """
    names = sorted(sizes, key=lambda g: (g is None, g or ""))
    weight = dict(zip(names, cycle(weights)))
    targets, free, left = {}, list(names), float(total)
    while free:
        each = left / sum(weight[g] for g in free)
        full = [g for g in free if each * weight[g] > most * sizes[g]]
        if not full:
            return targets | {g: each * weight[g] for g in free}
        for g in full:
            targets[g] = most * sizes[g]
            left -= targets[g]
        free = [g for g in free if g not in targets]
    return targets


def mixed_sources(documents: DataFrame, key: list[str], growth: float = 1.5) -> DataFrame:
    """Documents, with `size` and `source`, as a mix of `growth` times their words.

    Adds source_size, target and copies. Sources weigh 3, 1 and 2 in turn and give at
    most twice what they have. Short and long documents keep their shares of all words, as
    far as the sources' targets allow. An empty table gives an empty mix.
    """
    documents = documents.withColumn("__length", length_class("size"))
    sums = documents.groupBy("source").agg(F.sum("size").alias("n")).collect()
    sizes = {r[0]: r["n"] for r in sums}
    targets = share_out(sizes, growth * sum(sizes.values()))
    lengths = {r[0]: growth * r["n"] for r in documents.groupBy("__length").agg(F.sum("size").alias("n")).collect()}
    rated = tilted_rates(documents, {"source": targets, "__length": lengths}, soft={"__length": SOFTNESS})
    mix = copies_from_rates(rated, "source", key).drop("__length")
    return with_group_values(with_group_values(mix, "source", sizes, "source_size"), "source", targets, "target")


def repeat_documents(documents: DataFrame, growth: float = 1.5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The mix itself: every document as often as `mixed_sources` takes it, up to twice.

    Documents need a source. Rows repeated under one key are all taken equally often.
    """
    sizes = stored(documents.select(key, "source", word_count(text).alias("size")), "sizes")
    copies = (mixed_sources(sizes, [key], growth).groupBy(F.col(key).alias("__mixed"))
              .agg(F.max("copies").cast("int").alias("__copies")).filter("__copies > 0"))
    return (documents.join(copies, F.col(key).eqNullSafe(F.col("__mixed")))
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(*documents.columns))


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a source-balanced training mix of 1.5 times the corpus takes from every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "source", word_count("text").alias("size"))
    mix = mixed_sources(stored(documents, "sizes"), ["doc_id"])
    return mix.select("doc_id", "size", F.col("source_size").cast("long").alias("source_size"), "target",
                      (F.col("size") * F.col("copies")).alias("taken"))
