"""Document quality by attention-based multiple-instance learning.

Only whole documents are labelled, though often a few passages make them bad.
Every passage is encoded, gated attention weighs the passages, and the weighted
sum of their codes is scored. Weights and scores are learned together.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.languages import held_out
from strata.llm.words import BETWEEN_SPACES, find_words, hash_words, mix, slices, text_bytes

PASSAGE_WORDS = 50
#: The model is fitted on this many labelled documents at most, chosen by a hash of their id.
FIT_DOCUMENTS = 4000
#: From longer documents the fit takes this many passages, evenly spread. Scores come from all passages.
FIT_PASSAGES = 400
CODES = 16

_CLASSES = {"upper": [*range(65, 91)], "digit": [*range(48, 58)], "stop": [*b".,;:'"], "shout": [*b"!?"],
            "bar": [*b"|<>{}[]=\\/_"], "sign": [*b"#$%&*@^~+"], "wide": [*range(128, 256)], "line": [10, 13]}
FEATURES = len(_CLASSES) + 7


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for every passage, and where each text's passages start.

    Passages are PASSAGE_WORDS words long; a text without words has one, all zero.
    """
    words = find_words(texts, BETWEEN_SPACES)
    raw, _ = text_bytes(texts)
    hashes = hash_words(words)
    count = np.diff(words.offsets)
    number = np.maximum(1, -(-count // PASSAGE_WORDS))
    at = np.concatenate([[0], np.cumsum(number)])
    text = np.repeat(np.arange(len(count)), number)
    first = words.offsets[:-1][text] + (np.arange(at[-1]) - at[:-1][text]) * PASSAGE_WORDS
    last = np.minimum(first + PASSAGE_WORDS, words.offsets[1:][text])
    size = last - first
    some = size > 0
    out = np.zeros((at[-1], FEATURES), dtype=np.float32)
    if not some.any():
        return out, at
    begin, end = words.starts[first[some]], words.ends[last[some] - 1]
    length = np.maximum(end - begin, 1)
    for column, members in enumerate(_CLASSES.values()):
        table = np.zeros(256, dtype=np.int32)
        table[members] = 1
        running = np.concatenate([[0], np.cumsum(table[raw])])
        out[some, column] = (running[end] - running[begin]) / length
    passage = np.repeat(np.arange(at[-1]), size)
    again = np.zeros(len(hashes), dtype=bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (passage[1:] == passage[:-1])
    distinct = np.sort((passage.astype(np.uint64) << np.uint64(40)) | (mix(hashes) >> np.uint64(24)))
    fresh = np.ones(len(distinct), dtype=bool)
    fresh[1:] = distinct[1:] != distinct[:-1]
    letters = (words.ends - words.starts).astype(np.float64)
    mean = np.bincount(passage, letters, at[-1])[some] / size[some]
    column = len(_CLASSES)
    out[some, column] = np.bincount(passage, again, at[-1])[some] / size[some]
    out[some, column + 1] = np.bincount((distinct[fresh] >> np.uint64(40)).astype(np.int64), minlength=at[-1])[some] / size[some]
    out[some, column + 2] = np.minimum(mean, 50) / 10
    out[some, column + 3] = np.sqrt(np.maximum(np.bincount(passage, np.minimum(letters, 1e4) ** 2, at[-1])[some] / size[some]
                                               - np.minimum(mean, 1e4) ** 2, 0)).clip(0, 50) / 10
    out[some, column + 4] = np.bincount(passage, letters == 1, at[-1])[some] / size[some]
    out[some, column + 5] = size[some] / PASSAGE_WORDS
    out[:, column + 6] = np.log1p(count[text]) / 10
    return out, at


class Model(NamedTuple):
    """Weights of encoder, gated attention and score, and the scaling of features."""

    center: np.ndarray
    scale: np.ndarray
    encode: np.ndarray
    look: np.ndarray
    gate: np.ndarray
    weigh: np.ndarray
    judge: np.ndarray


def _forward(w: list[np.ndarray], x: np.ndarray, at: np.ndarray):
    encode, look, gate, weigh, judge = w
    code = np.tanh(x @ encode[:-1] + encode[-1])
    seen, open_ = np.tanh(code @ look), 1 / (1 + np.exp(-code @ gate))
    energy = (seen * open_) @ weigh
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    energy = np.exp(energy - np.maximum.reduceat(energy, at[:-1])[text])
    attention = energy / np.add.reduceat(energy, at[:-1])[text]
    whole = np.add.reduceat(attention[:, None] * code, at[:-1], axis=0)
    score = 1 / (1 + np.exp(-np.clip(whole @ judge[:-1] + judge[-1], -30, 30)))
    return code, seen, open_, attention, whole, score, text


def fit(x: np.ndarray, at: np.ndarray, labels: np.ndarray, steps: int = 400, seed: int = 0) -> Model:
    """Full-batch Adam on the log loss of documents, from a fixed start."""
    center, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = np.clip((x - center) / scale, -8, 8).astype(np.float64)
    rng = np.random.default_rng(seed)
    w = [rng.normal(0, 0.3, s) for s in ((x.shape[1] + 1, CODES), (CODES, CODES), (CODES, CODES), (CODES,), (CODES + 1,))]
    first, second = [np.zeros_like(a) for a in w], [np.zeros_like(a) for a in w]
    for step in range(1, steps + 1):
        encode, look, gate, weigh, judge = w
        code, seen, open_, attention, whole, score, text = _forward(w, x, at)
        off = (score - labels) / len(labels)
        to_whole = np.outer(off, judge[:-1])
        along = (to_whole[text] * code).sum(axis=1)
        to_energy = attention * (along - np.add.reduceat(attention * along, at[:-1])[text])
        to_seen = np.outer(to_energy, weigh) * open_ * (1 - seen ** 2)
        to_open = np.outer(to_energy, weigh) * seen * open_ * (1 - open_)
        to_code = (attention[:, None] * to_whole[text] + to_seen @ look.T + to_open @ gate.T) * (1 - code ** 2)
        slopes = [np.vstack([x.T @ to_code, to_code.sum(axis=0)]), code.T @ to_seen, code.T @ to_open,
                  (seen * open_).T @ to_energy, np.append(whole.T @ off, off.sum())]
        for i, slope in enumerate(slopes):
            slope = slope + 1e-4 * w[i]
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope ** 2
            w[i] = w[i] - 0.02 * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return Model(center, scale, *w)


def learn_quality(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  label: str = "quality") -> Model | None:
    """A model from labelled documents, None if there are none.

    Labels are 0 and 1; other rows of `labels` are left out. At most FIT_DOCUMENTS
    documents reach the driver, each as features of at most FIT_PASSAGES passages.
    """
    chosen = (labels.filter(F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias("label")).dropna()
              .dropDuplicates([key]).orderBy(F.xxhash64(key), key).limit(FIT_DOCUMENTS))
    rows = documents.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key).select("label", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                x, at = passage_features(batch.column(1))
                chosen = (np.linspace(a, b - 1, min(b - a, FIT_PASSAGES)).astype(int) for a, b in zip(at[:-1], at[1:], strict=True))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x[c].tobytes() for c in chosen], pa.binary())],
                                                 names=["label", "bag"])

    bags = rows.mapInArrow(encode, "label int, bag binary").collect()
    if not bags:
        return None
    bags.sort(key=lambda r: (bytes(r.bag), r.label))
    x = [np.frombuffer(r.bag, dtype=np.float32).reshape(-1, FEATURES) for r in bags]
    return fit(np.concatenate(x), np.concatenate([[0], np.cumsum([len(b) for b in x])]), np.array([r.label for r in bags], float))


def score_quality(documents: DataFrame, model: Model | None, text: str = "text", into: str = "score") -> DataFrame:
    """Documents with `into`, the likelihood of good quality from all their passages.

    NULL and empty texts are scored like any other, as one empty passage. Without a
    model every score is 0.5. A column that is already named so is replaced.
    """
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = [np.empty(0)]
        for batch in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            x, at = passage_features(batch.column(0))
            x = np.clip((x - model.center) / model.scale, -8, 8)
            out.append(_forward(list(model[2:]), x, at)[5])
        return pa.array(np.concatenate(out))

    return documents.drop(into).withColumn(into, F.lit(0.5) if model is None else score(text))


def document_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    model = learn_quality(documents, labels.filter(~held_out("doc_id")))
    return score_quality(documents, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
