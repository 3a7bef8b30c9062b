"""Alignment of two tokenizers over the same texts.

Both tokenizers cut the bytes of a text, so their tokens end at increasing places. Merging
the two lists of ends shows which tokens overlap and where both end at once, which closes
a group. The merging is cut along its diagonals: a binary search on each finds how many
ends of either list lie before it. So all pieces take the same number of steps and need
nothing from each other; a group may begin in one piece and end in a later one.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from strata.llm.tables import stored
from strata.llm.words import slices
from strata.session import broadcast_if_bounded

#: Steps of a merge that one piece takes.
PIECE_STEPS = 1 << 15
#: How byte-level vocabularies of this kind cut a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Tokens:
    """A tokenizer: `encode` gives a text's ids, `parts` the bytes of every id."""

    def __init__(self, encode, parts: list[bytes]) -> None:
        self.encode, self.parts = encode, parts
        self.sizes = np.array([len(p) for p in parts], dtype=np.int64)
        signs = np.array([[f"{i}{end}" for i in range(len(parts))] for end in ",|;"], dtype="S8")
        self.signs = signs.view(np.uint8).reshape(3, len(parts), 8)


@lru_cache(maxsize=2)
def byte_level_tokens(file: bytes) -> Tokens:
    """From the bytes of a tokenizer's JSON file. Strings of special tokens are ordinary text."""
    model = json.loads(file)["model"]
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*shown}))}
    ranks = {bytes(letters[c] for c in name): i for name, i in model["vocab"].items()}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids don't follow the order of merges")
    encoding = tiktoken.Encoding("byte level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    parts = [b""] * (max(ranks.values()) + 1)
    for part, i in ranks.items():
        parts[i] = part
    return Tokens(lambda texts: [encoding.encode_ordinary(" " + t) for t in texts], parts)


@lru_cache(maxsize=2)
def piece_tokens(file: bytes) -> Tokens:
    """From the bytes of a SentencePiece model, which itself puts a space before every text."""
    model = SentencePieceProcessor(model_proto=file)
    names = map(model.id_to_piece, range(model.get_piece_size()))
    parts = [bytes([int(n[3:-1], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    return Tokens(lambda texts: model.encode(texts, num_threads=1), parts)


def merge_path(a: np.ndarray, b: np.ndarray, steps: int = PIECE_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """How many of a and of b come first in their merge, after every `steps` steps; of equals, a's come first."""
    diagonal = np.append(np.arange(0, len(a) + len(b), steps), len(a) + len(b))
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while len(still := np.flatnonzero(low < high)):
        middle = (low[still] + high[still]) // 2
        more = a[middle] <= b[diagonal[still] - middle - 1]
        low[still[more]] = middle[more] + 1
        high[still[~more]] = middle[~more]
    return low, diagonal - low


def piece_overlaps(a: np.ndarray, b: np.ndarray, i: slice, j: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of a and b that overlap, for the ends of one piece; and which of these overlaps close a group.

    Every token of a overlaps the token of b that holds its last byte, and the other way
    round. Where both end at once, this is one overlap, found with the token of a.
    """
    holder = j.start + np.searchsorted(b[j], a[i])
    shared = b[holder] == a[i]
    after = i.start + np.searchsorted(a[i], b[j], side="right")
    own = (after == 0) | (a[after - 1] != b[j])
    return (np.concatenate([np.arange(i.start, i.stop), after[own]]),
            np.concatenate([holder, np.arange(j.start, j.stop)[own]]),
            np.concatenate([shared, np.zeros(own.sum(), dtype=bool)]))


def overlaps(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All overlaps of tokens that end at a and at b; both lists end at the same place."""
    at_a, at_b = merge_path(a, b)
    pieces = [piece_overlaps(a, b, slice(*i), slice(*j)) for i, j in zip(
        zip(at_a[:-1], at_a[1:], strict=True), zip(at_b[:-1], at_b[1:], strict=True), strict=True)]
    return tuple(np.concatenate(p) for p in zip(*pieces, strict=True))


def grouped_ids(a: Tokens, b: Tokens, ids_a: np.ndarray, ids_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray,
                ends: np.ndarray) -> list[str]:
    """The groups of every text, as `a1,a2|b1;a3|b2,b3`.

    last_a and last_b are the last tokens of each group; ends[t] is the number of tokens of both kinds up to text t.
    """
    size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    place_a = np.arange(len(ids_a)) + np.repeat(last_b + 1 - size_b, size_a)
    place_b = np.arange(len(ids_b)) + np.repeat(last_a + 1, size_b)
    end_a, end_b = np.zeros(len(ids_a), dtype=np.int64), np.zeros(len(ids_b), dtype=np.int64)
    end_a[last_a], end_b[last_b] = 1, 2
    signs = np.empty((len(ids_a) + len(ids_b), 8), dtype=np.uint8)
    signs[place_a], signs[place_b] = a.signs[end_a, ids_a], b.signs[end_b, ids_b]
    at = np.concatenate([[0], np.cumsum((signs != 0).sum(axis=1))])[np.concatenate([[0], ends])]
    text = signs[signs != 0].tobytes().decode("ascii")
    return [text[x : max(x, y - 1)] for x, y in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]


def align_texts(texts: list[str | None], a: Tokens, b: Tokens) -> dict[str, pa.Array]:
    """The alignment of every text, see `align_tokenizers`."""
    texts = [t or "" for t in texts]
    ids = []
    for tokens in (a, b):
        ids.append(tokens.encode(texts))
    wanted = [(" " + t).encode() if t else None for t in texts]
    for t, want in enumerate(wanted):
        if any(b"".join(map(k.parts.__getitem__, own[t])) != want for k, own in zip((a, b), ids, strict=True)):
            ids[0][t] = ids[1][t] = []
    count = [np.fromiter(map(len, own), np.int64, len(texts)) for own in ids]
    flat = [np.concatenate([np.asarray(i, dtype=np.int64) for i in own] + [np.empty(0, np.int64)]) for own in ids]
    end_a, end_b = (np.cumsum(k.sizes[f]) for k, f in zip((a, b), flat, strict=True))
    of = np.repeat(np.arange(len(texts)), count[0])
    left, right, closes = overlaps(end_a, end_b) if len(end_a) else (np.empty(0, np.int64),) * 2 + (np.empty(0, bool),)
    groups = grouped_ids(a, b, *flat, left[closes], right[closes], np.cumsum(count[0] + count[1]))
    pair = flat[0][left] * len(b.parts) + flat[1][right]
    pairs, pair = np.unique(pair, return_inverse=True)
    linked, times = np.unique(of[left] * max(len(pairs), 1) + pair, return_counts=True)
    text, pair = np.divmod(linked, max(len(pairs), 1))
    first, second = np.divmod(pairs[pair], len(b.parts))
    links = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (first, second, times)], ["a", "b", "times"])
    at = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    return {"n_a": pa.array(count[0]), "n_b": pa.array(count[1]),
            "n_groups": pa.array(np.bincount(of[left[closes]], minlength=len(texts))),
            "n_links": pa.array(np.bincount(of[left], minlength=len(texts))),
            "groups": pa.array(groups, pa.string()), "links": pa.ListArray.from_arrays(pa.array(at), links)}


ALIGNED = ("n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<a: int, b: int, times: int>>")


def align_tokenizers(documents: DataFrame, a: bytes, b: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of a byte-level tokenizer (a) and of a SentencePiece model (b) overlap in every text.

    a and b are the bytes of the tokenizers' files. Both encode the text with one space
    before it. Returns key; n_a and n_b, the numbers of tokens; n_groups; n_links, the number
    of overlaps; groups, the ids of each group as `a1,a2|b1;a3|b2,b3`; and links, every pair
    of ids that overlap, with how often. A text that is NULL or empty, or whose tokens don't
    spell it exactly, has no tokens. Repeated rows are aligned each for itself.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = byte_level_tokens(a), piece_tokens(b)
        for whole in batches:
            for batch in slices(whole, "text"):
                columns = align_texts(batch.column(1).to_pylist(), first, second)
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns.values()], names=["key", *columns])

    return rows.mapInArrow(align, f"key {rows.schema['key'].dataType.simpleString()}, {ALIGNED}").withColumnRenamed("key", key)


def count_links(aligned: DataFrame) -> DataFrame:
    """Every pair of ids (a, b) that any text links, the number of texts that do, and whether no other b of its a has more."""
    pairs = aligned.select(F.explode("links").alias("link")).groupBy("link.a", "link.b").agg(F.count("*").alias("texts"))
    return pairs.withColumn("best", F.col("texts") == F.max("texts").over(Window.partitionBy("a")))


def rate_links(aligned: DataFrame) -> DataFrame:
    """Aligned texts with n_best, how many of their links are the most common of their a, and count_sum, how many texts
    hold each link, added up over all links. `row` is a number of its own for every row; it and the links are left out.
    """
    counts = broadcast_if_bounded(stored(count_links(aligned), "links"))
    rows = aligned.select("row", F.explode("links").alias("link")).select("row", "link.*")
    sums = rows.join(counts, ["a", "b"]).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("texts")).alias("count_sum"))
    return aligned.drop("links").join(sums, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])


def document_alignment_job(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of two tokenizers over every document, with how common its links are in all documents."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(folder, name), "rb") as file:
            files.append(file.read())
    aligned = align_tokenizers(spark.read.parquet(f"{data_dir}/documents.parquet"), *files)
    groups = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    kept = stored(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", groups.alias("groups_sha256"), "links",
                                 F.monotonically_increasing_id().alias("row")), "alignment")
    return rate_links(kept).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
