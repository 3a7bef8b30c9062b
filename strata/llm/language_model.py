"""Perplexity of documents under an interpolated modified Kneser-Ney n-gram model.

Documents are stored in chunks. From the longest n-grams down to single words, every
chunk sends its distinct n-grams, as sorted hashes, to the shards of the model. A shard
adds up the counts of all chunks in sorted arrays, which its worker maps into memory, and
answers each chunk with the counts of just the n-grams it asked for. So no worker ever
holds the whole model, whatever the corpus size.

Kneser-Ney counts a shorter n-gram by the distinct longer ones that end in it. Each n-gram
therefore belongs to the first chunk that has it in training, and only that chunk counts it
for the next shorter ones. An n-gram's shard follows from the hash of all its words, so
what follows a frequent word is spread over all shards.
"""

from __future__ import annotations

import mmap
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.languages import held_out
from strata.llm.tables import stored
from strata.llm.words import BETWEEN_SPACES, find_words, hash_words, mix, slices

#: Text in a chunk, and text for which the model has a shard, about.
CHUNK_BYTES, SHARD_BYTES = 4 << 20, 16 << 20
START, END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
#: N-grams are told apart by the highest 56 bits of their hashes.
KEY_BITS = np.uint64(0xFFFFFFFFFFFFFF00)
#: What is known of an n-gram: its count, what follows it (how much in all, and how many n-grams once, twice and more often), and how often a word occurs.
COUNT, AFTER, ONES, TWOS, MORE, OCCURS = range(6)
NOBODY = np.iinfo(np.int64).max
CHUNKS = "chunk long, texts binary"
MESSAGE = "level int, shard int, chunk long, keys binary, numbers binary, totals array<long>"
MESSAGES = pa.schema([("level", pa.int32()), ("shard", pa.int32()), ("chunk", pa.int64()), ("keys", pa.binary()),
                      ("numbers", pa.binary()), ("totals", pa.list_(pa.int64()))])


def packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed byte by byte: first all lowest bytes, then the next."""
    return zstandard.compress(np.ascontiguousarray(numbers.reshape(-1).view(np.uint8).reshape(-1, 8).T).data, 1)


def unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).reshape(-1).view(kind)


def packed_keys(keys: np.ndarray) -> bytes:
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)


def mapped(array: np.ndarray) -> np.ndarray:
    """The array in a memory map of its own, which goes back to the system with its last user."""
    if not array.size:
        return array
    own = np.frombuffer(mmap.mmap(-1, array.nbytes), dtype=array.dtype).reshape(array.shape)
    own[...] = array
    return own


def summed(parts: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, the sums of their rows of numbers, and the first part that counts them.

    Parts are added up whenever they outgrow the sums so far, so memory follows the
    distinct keys, not the number of parts. Keys without any number are left out.
    """
    waiting, size, most = [], 0, 1 << 20

    def merged() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, numbers, owner = (np.concatenate(x) for x in zip(*waiting, strict=True))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else []
        if not len(first):
            return keys, numbers, owner
        return keys[first], np.add.reduceat(numbers[order], first), np.minimum.reduceat(owner[order], first)

    for part, (keys, numbers) in enumerate(parts):
        some = numbers.any(axis=1)
        waiting.append((keys[some], numbers[some], np.where(numbers[some, COUNT] > 0, part, NOBODY)))
        size += len(waiting[-1][0])
        if size > most:
            waiting = [merged()]
            size, most = 0, max(len(waiting[0][0]), 1 << 20)
    return merged()


class Runs:
    """The runs of 1 to `order` tokens of a chunk; a text's tokens are its words and an end.

    keys[k] has the distinct runs of k tokens, in order. Token i ends run ends[k][i] and
    follows run before[k][i]. Starts stand before a text.
    """

    def __init__(self, texts: pa.ChunkedArray | pa.Array, order: int) -> None:
        words = find_words(texts, BETWEEN_SPACES)
        count = np.diff(words.offsets)
        self.at = words.offsets + np.arange(len(words.offsets))
        self.text = np.repeat(np.arange(len(count)), count + 1)
        token = np.full(self.at[-1], END)
        own = np.ones(len(token), dtype=bool)
        own[self.at[1:] - 1] = False
        token[own] = hash_words(words)
        self.keys, self.ends, self.before = {}, {}, {}
        run, start = token, np.full(1, START)
        for k in range(1, order + 1):
            self.keys[k], place = np.unique(np.concatenate([run, start]) & KEY_BITS, return_inverse=True)
            self.ends[k] = place[:-1]
            self.before[k] = np.roll(place, 1)[:-1]
            self.before[k][self.at[:-1]] = place[-1]
            previous = np.concatenate([start, run[:-1]])
            previous[self.at[:-1]] = start
            run = mix(mix(previous) + token)
            start = mix(mix(start) + START)

    def counts(self, level: int, learn: np.ndarray, longer: np.ndarray | None) -> np.ndarray:
        """What this chunk adds to the numbers of its runs, one row for each.

        learn: which tokens are for training; longer: the answer for runs one token longer.
        """
        size = len(self.keys[level])
        tally = lambda runs, weights=None: np.bincount(runs, weights, size).astype(np.int64)
        if longer is None:
            return tally(self.ends[level][learn])[:, None]
        token = np.zeros(len(longer), dtype=np.int64)
        token[self.ends[level + 1]] = np.arange(len(self.text))
        mine = longer[:, -1] > 0
        token, count = token[mine], longer[mine, COUNT]
        after = self.before[level][token]
        out = [tally(self.ends[level][token]), tally(after, count), tally(after[count == 1]), tally(after[count == 2]),
               tally(after[count > 2])]
        return np.stack(out + [tally(self.ends[1][learn])] * (level == 1), axis=1)


def table(rows: list[tuple]) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [[]] * len(MESSAGES)
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, MESSAGES, strict=True)], schema=MESSAGES)


def questions(runs: Runs, level: int, numbers: np.ndarray, chunk: int, bits: int) -> pa.Table:
    """A chunk's runs of one length with their numbers, a message for each shard; the highest bits of a hash name the shard."""
    keys = runs.keys[level]
    borders = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)) if bits else []
    borders = [0, *borders, len(keys)]
    return table([(level, shard, chunk, packed_keys(keys[a:b]), packed(numbers[a:b].T), None)
                  for shard, (a, b) in enumerate(zip(borders[:-1], borders[1:], strict=True)) if b > a])


def answers(asked: pa.Table) -> pa.Table:
    """A shard's sums for every chunk that asked, with a last number that says whether the run is the chunk's own."""
    asked = asked.sort_by("chunk")
    level, shard = asked["level"][0].as_py(), asked["shard"][0].as_py()
    wanted = lambda: (unpacked_keys(k.as_py()) for k in asked["keys"])  # anew each time, one chunk in memory
    rows_of = lambda keys, numbers: unpacked(numbers.as_py()).reshape(-1, len(keys)).T
    keys, numbers, owner = map(mapped, summed((k, rows_of(k, n)) for k, n in zip(wanted(), asked["numbers"], strict=True)))
    count = numbers[:, COUNT]
    totals = [*((count == n).sum() for n in range(1, 5)), (count > 0).sum(), count.sum()]
    if level == 1:
        totals += [(numbers[:, OCCURS] > 0).sum(), numbers[:, OCCURS].sum()]
    out = [(level, shard, None, None, None, [int(t) for t in totals])]
    for part, (chunk, own) in enumerate(zip(asked["chunk"].to_pylist(), wanted(), strict=True)):
        known = np.zeros((len(own), numbers.shape[1] + 1), dtype=np.int64)
        if len(keys):
            at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            found = keys[at] == own
            known[found, :-1] = numbers[at[found]]
            known[found, -1] = owner[at[found]] == part
        out.append((level, shard, chunk, None, packed(known.T), None))
    return table(out)


def answered(known: pa.Table, level: int, runs: Runs) -> np.ndarray:
    """What all shards say about a chunk's runs of one length, in the order of its keys."""
    bits = [(s, n) for k, s, n in zip(known["level"].to_pylist(), known["shard"].to_pylist(), known["numbers"], strict=True)
            if k == level]
    width = 2 if level == max(runs.keys) else 7 if level == 1 else 6
    return np.concatenate([unpacked(n.as_py()).reshape(width, -1).T for _, n in sorted(bits, key=lambda b: b[0])])


def discounts(ones: float, twos: float, threes: float, fours: float) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and 3 or more; 0.5 of each where the corpus is too small to tell."""
    if not min(ones, twos, threes, fours):
        return np.array([0, 0.5, 0.5, 0.5])
    y = ones / (ones + 2 * twos)
    return np.array([0, *np.clip([1 - 2 * y * twos / ones, 2 - 3 * y * threes / twos, 3 - 4 * y * fours / threes],
                                 0.01, [0.99, 1.99, 2.99])])


def likelihoods(runs: Runs, known: dict[int, np.ndarray], totals: dict[int, list[int]]) -> np.ndarray:
    """Each token's probability after the ones before it: every length's discounted share, the rest left to the next shorter one."""
    likely = np.full(len(runs.text), 1 / (totals[1][6] + 1))
    for level in sorted(known):
        ones, twos, threes, fours, distinct, total = totals[level][:6]
        off = discounts(ones, twos, threes, fours)
        count = known[level][runs.ends[level], COUNT]
        if level == 1:
            after, ways = np.full(len(count), total), np.array([[ones, twos, distinct - ones - twos]])
        else:
            before = known[level - 1][runs.before[level - 1]]
            after, ways = before[:, AFTER], before[:, [ONES, TWOS, MORE]]
        direct = np.maximum(count - off[np.minimum(count, 3)], 0)
        likely = np.where(after > 0, (direct + ways @ off[1:] * likely) / np.maximum(after, 1), likely)
    return likely


def score_documents(documents: DataFrame, train: Column, key: str = "doc_id", text: str = "text", order: int = 3) -> DataFrame:
    """Log10 probability of every text under a model of the texts where `train` holds.

    Returns key, train, n_tokens, n_known (tokens seen in training), train_tokens, base_score (add-one
    unigrams) and score (the model of n-grams up to `order` tokens, two or more). A text's tokens are its
    words, between white space, A-Z in lower case, and an end; NULL and empty texts have only the end.
    Perplexity is 10 ** (-score / n_tokens). Repeated rows are scored, and learned from, each time.
    Without training texts every score is 0.
    """
    if order < 2:
        raise ValueError("order must be 2 or more")
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                            F.coalesce(train, F.lit(False)).alias("train"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, (size // SHARD_BYTES).bit_length())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for whole in batches:
            for batch in slices(whole, "text", CHUNK_BYTES):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                    writer.write_batch(batch)
                yield pa.record_batch({"chunk": pa.array([number], pa.int64()),
                                       "texts": pa.array([sink.getvalue().to_pybytes()], pa.binary())})
                number += 1

    def read(texts: pa.Array | pa.ChunkedArray) -> pa.Table:
        return pa.ipc.open_stream(texts[0].as_buffer()).read_all()

    def learned(chunk: pa.Table, runs: Runs) -> np.ndarray:
        return chunk["train"].to_numpy()[runs.text]

    def ask_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                chunk = read(batch["texts"][row:])
                runs = Runs(chunk["text"], order)
                yield from questions(runs, order, runs.counts(order, learned(chunk, runs), None), batch["chunk"][row].as_py(),
                                     bits).to_batches()

    def ask(level: int):
        def ask_level(texts: pa.Table, known: pa.Table) -> pa.Table:
            chunk = read(texts["texts"])
            runs = Runs(chunk["text"], order)
            return questions(runs, level, runs.counts(level, learned(chunk, runs), answered(known, level + 1, runs)),
                             texts["chunk"][0].as_py(), bits)
        return ask_level

    chunks = stored(rows.mapInArrow(cut, CHUNKS), "chunks")
    by_chunk = chunks.groupBy("chunk")
    told: dict[int, DataFrame] = {}
    totals: dict[int, list[int]] = {}
    for level in range(order, 0, -1):
        asked = (chunks.mapInArrow(ask_first, MESSAGE) if level == order
                 else by_chunk.cogroup(told[level + 1].groupBy("chunk")).applyInArrow(ask(level), MESSAGE))
        found = stored(asked.groupBy("shard").applyInArrow(answers, MESSAGE), f"counts-{level}")
        told[level] = found.filter("chunk IS NOT NULL").select("level", "shard", "chunk", "numbers")
        sums = found.filter("chunk IS NULL").agg(*(F.sum(F.get("totals", F.lit(i))) for i in range(8))).first()
        totals[level] = [n or 0 for n in sums]

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        chunk = read(texts["texts"])
        runs = Runs(chunk["text"], order)
        numbers = {level: answered(known, level, runs) for level in range(1, order + 1)}
        seen = numbers[1][runs.ends[1], OCCURS]
        vocabulary, trained = totals[1][6:]
        start = runs.at[:-1]
        return pa.table({
            "key": chunk["key"], "train": chunk["train"], "n_tokens": np.diff(runs.at),
            "n_known": np.add.reduceat((seen > 0).astype(np.int64), start), "train_tokens": np.full(len(start), trained),
            "base_score": np.add.reduceat(np.log10((seen + 1) / (trained + vocabulary + 1)), start),
            "score": np.add.reduceat(np.log10(likelihoods(runs, numbers, totals)), start)})

    everything = told[order]
    for level in range(1, order):
        everything = everything.union(told[level])
    kind = rows.schema["key"].dataType.simpleString()
    return by_chunk.cogroup(everything.groupBy("chunk")).applyInArrow(
        score, f"key {kind}, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    ).withColumnRenamed("key", key)


def document_perplexity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of the corpus."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    scored = score_documents(documents, ~held_out("doc_id", 7, 2))
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))
