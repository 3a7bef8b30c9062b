"""Exact similarity join on word shingles, and the groups its links form.

Every document is its set of distinct shingles. Documents meet in tiles: those whose
smallest hashes agree and whose set sizes lie in neighbouring bands. In a tile, hashed
bitmaps bound every overlap from above, and only pairs that may still reach the
threshold are intersected exactly. Copies with equal sets count once.

Large groups of near copies would make a square of pairs. So every document is first
compared with the likeliest partner in each of its tiles only. Pairs inside the groups
that these links form need no comparison, as they can't change the groups. Then all
pairs that are left between different groups are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import stored
from strata.llm.words import BETWEEN_SPACES, chain, find_words, hash_words, mix, shingles, slices

#: A pair with a similarity of 0.8 meets in none of TILES tiles about once in a billion
#: times, as each holds two smallest hashes; closer pairs are missed still less.
TILES = 20
#: Members compared in one piece; larger tiles are compared piece by piece.
PIECE = 1024
BIT_WIDTHS = (256, 1 << 16)
FILTER_BITS = 1 << 24

FEATURES = "doc long, n long, node long, tiles array<long>, bits binary"


def sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    words = find_words(texts, BETWEEN_SPACES)
    hashes, at = shingles(words, hash_words(words), length)
    return [np.unique(hashes[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]


def signature(members: np.ndarray) -> tuple[int, list[int], bytes]:
    """A set's own hash, its tiles and its bitmap of four bits or more for each member."""
    whole = np.array([members.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(members)), len(members)], dtype=np.uint64)
    smallest = np.array([(members * np.uint64(2 * k + 1) ^ (members >> np.uint64(31)) * np.uint64(0xC2B2AE3D27D4EB4F + 2 * k)).min()
                         for k in range(2 * TILES)], dtype=np.uint64)
    tiles = mix(smallest[::2] * np.uint64(0x9E3779B97F4A7C15) + smallest[1::2] + np.arange(TILES, dtype=np.uint64))
    width = min(max(BIT_WIDTHS[0], 1 << (4 * len(members) - 1).bit_length()), BIT_WIDTHS[1])
    bits = np.zeros(width, dtype=bool)
    bits[(members & np.uint64(width - 1)).astype(np.int64)] = True
    return int(chain(whole, 3)[0]) - (1 << 63), tiles.astype(np.int64).tolist(), np.packbits(bits, bitorder="little").tobytes()


def features(documents: DataFrame, length: int) -> DataFrame:
    """Set size, hash, tiles and bitmap of every (doc, text); without words the rest is NULL."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                own = sets(batch.column(1), length)
                found = [signature(s) if len(s) else (None, None, None) for s in own]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([len(s) for s in own], pa.int64()), pa.array([f[0] for f in found], pa.int64()),
                     pa.array([f[1] for f in found], pa.list_(pa.int64())), pa.array([f[2] for f in found], pa.binary())],
                    names=["doc", "n", "node", "tiles", "bits"])
    return documents.mapInArrow(run, FEATURES)


def tile_pairs(nodes: DataFrame, threshold: float, likeliest: bool = False) -> DataFrame:
    """Pairs (a, b) with different labels that meet in a tile and may reach the threshold by their bitmaps.

    With `likeliest` only the best partner of every node in its piece of a tile, so there
    are no more pairs than members. Pieces differ from tile to tile.
    """
    rows = nodes.select("node", "n", "label", F.explode("tiles").alias("tile"))
    mixed = rows.groupBy("tile").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low != high")
    band = F.floor(F.log(F.col("n").cast("double")) / float(np.log(1 / (threshold - 0.01)))).cast("int")
    rows = (rows.join(mixed.select("tile"), "tile").withColumn("own", band)
            .withColumn("band", F.explode(F.array(F.col("own"), F.col("own") + 1))))
    sizes = (rows.groupBy("tile", "band").agg(F.count("*").alias("members"), F.min("label").alias("low"),
                                              F.max("label").alias("high")).filter("low != high"))
    pieces = F.ceil(F.col("members") / PIECE).cast("int")
    rows = (rows.join(sizes.select("tile", "band", "members"), ["tile", "band"])
            .withColumn("piece", F.pmod(F.xxhash64("node", "tile"), pieces).cast("int"))
            .withColumn("other", F.col("piece") if likeliest else F.explode(F.sequence(F.lit(0), pieces - 1)))
            .join(nodes.select("node", "bits"), "node")  # bitmaps join late: most documents meet nobody
            .select("tile", "band", F.least("piece", "other").alias("i"), F.greatest("piece", "other").alias("j"),
                    F.struct("node", "n", "label", (F.col("own") == F.col("band")).alias("home"), "piece", "bits").alias("m")))
    tiles = rows.groupBy("tile", "band", "i", "j").agg(F.collect_list("m").alias("m")).filter(F.size("m") > 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, members in zip(*(batch.column(c) for c in range(3)), strict=True):
                a, b = possible(members.values, threshold, i.as_py() != j.as_py(), likeliest)
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
    return tiles.select("i", "j", "m").mapInArrow(run, "a long, b long").distinct()


def possible(members: pa.StructArray, threshold: float, across: bool, likeliest: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a tile whose overlap, bounded by bitmaps, may reach the threshold; or just the best for every member."""
    node, n, label, home, piece = (np.asarray(members.field(k).to_numpy(zero_copy_only=False)) for k in range(5))
    raw = members.field(5).to_pylist()
    width = min(map(len, raw))
    bits = np.stack([np.bitwise_or.reduce(np.frombuffer(r, dtype=np.uint64).reshape(-1, width // 8), axis=0) for r in raw])
    left, right = [], []
    best, partner = np.zeros(len(node)), np.arange(len(node))
    for i in range(len(node) - 1):
        rest = slice(i + 1, None)
        both = np.minimum(
            n[i] - np.bitwise_count(bits[i] & ~bits[rest]).sum(axis=1, dtype=np.int64),
            n[rest] - np.bitwise_count(bits[rest] & ~bits[i]).sum(axis=1, dtype=np.int64))
        good = (both >= threshold * (n[i] + n[rest] - both) - 1e-6) & (label[rest] != label[i]) & (home[rest] | home[i])
        if across:
            good &= piece[rest] != piece[i]
        at = np.flatnonzero(good) + i + 1
        if likeliest:
            if len(at):
                alike = both[at - i - 1] / (n[i] + n[at] - both[at - i - 1])
                better = alike > best[at]
                best[at[better]], partner[at[better]] = alike[better], i
                if alike.max() > best[i]:
                    best[i], partner[i] = alike.max(), at[alike.argmax()]
            continue
        left.append(np.minimum(node[i], node[at]))
        right.append(np.maximum(node[i], node[at]))
    if likeliest:
        at = np.flatnonzero(best)
        left, right = [np.minimum(node[at], node[partner[at]])], [np.maximum(node[at], node[partner[at]])]
    return np.concatenate(left), np.concatenate(right)


def needed(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents that may be among the ids, by a table of FILTER_BITS bits whatever their number.

    It keeps most of the texts that no pair needs out of the join that follows.
    """
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(FILTER_BITS)) + 1  # buckets of 32768 bits count from bit 1
    table = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    rows = (ids.select(place("doc").alias("p")).groupBy(F.bitmap_bucket_number("p").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits")).collect())
    for row in rows:
        table[(row.bucket - 1) * 4096 : row.bucket * 4096] = np.frombuffer(row.bits, dtype=np.uint8)
    shared = documents.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def there(p: pd.Series) -> pd.Series:
        at = p.to_numpy() - 1
        return pd.Series((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))
    return documents.filter(there(place("doc")))


def linked(pairs: DataFrame, nodes: DataFrame, documents: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs whose sets overlap by `percent` of their union or more."""
    pairs = stored(pairs, "pairs")
    ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    chosen = stored(nodes.join(ends, "node").select("node", "doc"), "ends")
    texts = needed(documents, chosen).join(chosen, "doc").select("node", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "left"):
                keep = []
                for one, two in zip(sets(batch.column(2), length), sets(batch.column(3), length), strict=True):
                    both = len(np.intersect1d(one, two, assume_unique=True))
                    keep.append(100 * both >= percent * (len(one) + len(two) - both))
                yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
    return (pairs.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b")
            .select("a", "b", "left", "right").mapInArrow(run, "a long, b long"))


def components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node it can reach, as (node, label).

    Alternately hangs all larger, then all smaller neighbours of a node on its smallest
    neighbour, until each group is a star. Rounds grow with the logarithm of a
    group's diameter.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    edges, before = stored(edges, "edges"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = (both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .filter("a != b").distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        hung = edges.join(least, "a")
        edges = stored(hung.select("b", "m").union(least.select("a", "m")).toDF("a", "b").filter("a != b").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.toDF("node", "label")
        before = now


def group_near_copies(documents: DataFrame, length: int = 4, percent: int = 85, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Every document's `n_shingles` and `component_id`, as (key, n_shingles, component_id).

    Two documents link when they share `percent` of their distinct shingles of `length`
    words (80 at least); a text of fewer words is one shingle. component_id is the smallest
    key reachable by links. NULL and wordless texts link with nothing. Keys are whole numbers.
    """
    texts = documents.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    rows = stored(features(texts, length), "features")
    nodes = stored(rows.filter("node IS NOT NULL").dropDuplicates(["node"]), "nodes")
    alone = nodes.withColumn("label", F.col("node"))
    near = stored(linked(tile_pairs(alone, percent / 100, likeliest=True), nodes, texts, length, percent), "near")
    labelled = nodes.join(components(near), "node", "left").withColumn("label", F.coalesce("label", "node"))
    far = linked(tile_pairs(labelled, percent / 100), nodes, texts, length, percent)
    groups = components(near.union(far))
    classes = (rows.filter("node IS NOT NULL").groupBy("node").agg(F.min("doc").alias("first"))
               .join(groups, "node", "left").withColumn("label", F.coalesce("label", "node")))
    smallest = classes.groupBy("label").agg(F.min("first").alias("component"))
    named = classes.join(smallest, "label").select("node", "component")
    return (rows.select("doc", "n", "node").join(named, "node", "left")
            .select(F.col("doc").alias(key), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "doc").alias("component_id")))


def drop_near_copies(documents: DataFrame, length: int = 5, percent: int = 80, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """Documents without near copies: of every group the one with the smallest key stays.

    Rows repeated with key and text stay once. Documents without words stay. Those without
    a key stay if one of them has no copy with a key.
    """
    groups = group_near_copies(documents, length, percent, key, text)
    first = groups.filter(F.col(key).eqNullSafe(F.col("component_id"))).select(F.col(key).alias("__first")).distinct()
    return (documents.join(first, F.col(key).eqNullSafe(F.col("__first")), "left_semi")
            .dropDuplicates([key, text]).select(*documents.columns))


def near_copy_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles, directly or through others."""
    return group_near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
