"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are bound
into one vector: the first rotated twice, the second once, multiplied. A text is
the sum of its n-gram vectors, a language the sum of its texts, and a text has the
language whose vector is nearest by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import slices

DIMENSIONS = 1024
UNKNOWN = "und"
#: Above this many possible n-grams they are sorted instead of counted in a table.
TABLE_GRAMS = 1 << 24


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """The lower-case letter of every code point, and 32 for what is no letter."""
    return np.array([ord(c.lower()[0]) if (c := chr(p)).isalpha() else 32 for p in range(0x110000)], dtype=np.uint32)


@lru_cache(maxsize=100_000)
def letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng([7, code]).integers(0, 2, DIMENSIONS, dtype=np.int8) * np.int8(2) - np.int8(1)


def profiles(texts: list[str | None], groups: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums of n-gram vectors for each of `number` groups of texts, and how many letters each has."""
    texts = [t or "" for t in texts]
    joined = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le", "replace"), dtype=np.uint32)
    text = np.repeat(np.arange(len(texts) + 1), [1, *(len(t) + 1 for t in texts)]) - 1
    code = letters()[joined]
    keep = np.ones(len(code), dtype=bool)
    keep[1:] = (code[1:] != 32) | (code[:-1] != 32)
    code, text = code[keep], text[keep]
    letter = code != 32
    count = np.bincount(groups[text[letter]], minlength=number)
    out = np.zeros((number, DIMENSIONS), dtype=np.float32)
    if not letter.any():
        return out, count
    alphabet, symbol = dense(code)
    s = len(alphabet)
    gram = (symbol[:-2] * s + symbol[1:-1]) * s + symbol[2:]
    inner = letter[1:-1] | (text[:-2] == text[2:])
    gram, of = gram[inner], groups[text[1:-1][inner]]
    if s ** 3 <= TABLE_GRAMS:
        there = np.zeros(s ** 3, dtype=bool)
        there[gram] = True
        grams = np.flatnonzero(there)
        position = np.zeros(s ** 3, dtype=np.int64)
        position[grams] = np.arange(len(grams))
        position = position[gram]
    else:
        grams, position = np.unique(gram, return_inverse=True)
    base = np.stack([letter_vector(int(a)) for a in alphabet])
    first, second = np.roll(base, 2, axis=1), np.roll(base, 1, axis=1)
    for start in range(0, len(grams), 8192):
        block = grams[start : start + 8192]
        vectors = (first[block // (s * s)] * second[block // s % s] * base[block % s]).astype(np.float32)
        own = (position >= start) & (position < start + len(block))
        for low in range(0, number, 512):
            high = min(number, low + 512)
            some = own & (of >= low) & (of < high)
            counts = np.bincount((of[some] - low) * len(block) + position[some] - start,
                                 minlength=(high - low) * len(block))
            out[low:high] += counts.reshape(high - low, len(block)).astype(np.float32) @ vectors
    return out, count


def dense(code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes in order, and the place among them of every code."""
    number = np.zeros(int(code.max()) + 1, dtype=np.int64)
    number[code] = 1
    alphabet = np.flatnonzero(number)
    number[alphabet] = np.arange(len(alphabet))
    return alphabet, number[code]


def learn_languages(documents: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """Language names and their unit vectors, from every document that has text and language.

    Tasks send one vector for each language, added up in Spark; the driver gets the sums.
    """
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for whole in batches:
            for batch in slices(whole, "text"):
                names, of = np.unique(np.array(batch.column(1).to_pylist(), dtype=object).astype(str), return_inverse=True)
                vectors, _ = profiles(batch.column(0).to_pylist(), of, len(names))
                for name, vector in zip(names.tolist(), vectors, strict=True):
                    sums[name] = sums.get(name, 0.0) + vector.astype(np.float64)
        for name, vector in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [name] * DIMENSIONS, "at": np.arange(DIMENSIONS, dtype=np.int32),
                                              "value": vector})

    labelled = documents.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sums = (labelled.mapInArrow(bundle, "lang string, at int, value double")
            .groupBy("lang", "at").agg(F.sum("value").alias("value")).toPandas())
    table = sums.pivot(index="lang", columns="at", values="value").sort_index()
    vectors = table.to_numpy()
    return list(table.index), vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def identify_languages(documents: DataFrame, names: list[str], vectors: np.ndarray, text: str = "text") -> DataFrame:
    """Documents with `lang_pred` and `score`, the cosine with that language's vector (0 to 1).

    Texts that are NULL or have no letter get `und` and 0, and so does every text when
    no language was learned. Columns named lang_pred or score are replaced.
    """
    known = vectors.astype(np.float32)

    @F.pandas_udf("lang string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        out = []
        for batch in slices(pa.RecordBatch.from_pydict({"t": pa.array(texts, pa.string())}), "t"):
            own = batch.column(0).to_pylist()
            sums, count = profiles(own, np.arange(len(own)), len(own))
            if not names:
                out += [(UNKNOWN, 0.0)] * len(own)
                continue
            cosine = sums @ known.T / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
            best = cosine.argmax(axis=1)
            out += [(names[b], float(min(max(c[b], 0.0), 1.0))) if n else (UNKNOWN, 0.0)
                    for b, c, n in zip(best.tolist(), cosine, count.tolist(), strict=True)]
        return pd.DataFrame(out, columns=["lang", "score"])

    return (documents.drop("lang_pred", "score").withColumn("__nearest", nearest(text))
            .withColumns({"lang_pred": F.col("__nearest.lang"), "score": F.col("__nearest.score")}).drop("__nearest"))


def held_out(key: str, parts: int = 5, part: int = 0):
    """Whether a row is kept from learning: crc32 of its key, as text, falls into `part` of `parts`."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts == part, F.lit(False))


def document_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    names, vectors = learn_languages(documents.filter(~held_out("doc_id")))
    found = identify_languages(documents.select("doc_id", "text"), names, vectors)
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
