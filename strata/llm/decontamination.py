"""Removal of benchmark passages from training documents.

Test items become one generalised suffix automaton. The words of a document
stream through it, which tells at every word how long a passage ending there
also stands in some item. Passages that are long enough are hits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import ALPHANUMERIC, find_words, hash_words, slices

#: Words of test items in one automaton. A larger benchmark is matched block by block.
BLOCK_WORDS = 200_000


class Automaton:
    """Suffix automaton of several word sequences, and which items hold which window.

    A window is `window` words in a row, or a whole item that is shorter.
    """

    def __init__(self, items: list[tuple[object, np.ndarray]], window: int) -> None:
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ids = [item for item, _ in items]
        vocabulary = np.unique(np.concatenate([w for _, w in items]))
        self.vocabulary = vocabulary
        ends: list[tuple[int, int, int]] = []
        for number, (_, hashes) in enumerate(items):
            state = 0
            for count, word in enumerate(np.searchsorted(vocabulary, hashes).tolist(), 1):
                state = self._extend(state, word)
                if count >= window or count == len(hashes):
                    ends.append((state, min(window, count), number))
        #: (state, window length) -> items with that window
        self.windows: dict[int, dict[int, set[int]]] = {}
        for state, size, number in ends:
            self.windows.setdefault(self._holder(state, size), {}).setdefault(size, set()).add(number)
        self.shortest = min((size for _, size, _ in ends), default=window)
        self.sizes = sorted({size for _, size, _ in ends})

    def _extend(self, last: int, word: int) -> int:
        nxt, link, length = self.next, self.link, self.length
        if word in nxt[last]:
            there = nxt[last][word]
            return there if length[there] == length[last] + 1 else self._split(last, word, there)
        new = len(nxt)
        nxt.append({})
        link.append(0)
        length.append(length[last] + 1)
        while last != -1 and word not in nxt[last]:
            nxt[last][word] = new
            last = link[last]
        if last != -1:
            there = nxt[last][word]
            link[new] = there if length[there] == length[last] + 1 else self._split(last, word, there)
        return new

    def _split(self, state: int, word: int, there: int) -> int:
        nxt, link, length = self.next, self.link, self.length
        copy = len(nxt)
        nxt.append(dict(nxt[there]))
        link.append(link[there])
        length.append(length[state] + 1)
        link[there] = copy
        while state != -1 and nxt[state].get(word) == there:
            nxt[state][word] = copy
            state = link[state]
        return copy

    def _holder(self, state: int, size: int) -> int:
        """The state that stands for the last `size` words of what `state` has read."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def match(self, hashes: np.ndarray) -> tuple[np.ndarray, set[int]]:
        """Which words lie in a window of some item, and the numbers of those items."""
        hit, found = np.zeros(len(hashes), dtype=bool), set()
        word = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = np.concatenate([[False], self.vocabulary[word] == hashes, [False]])
        edges = np.flatnonzero(known[1:] != known[:-1])
        for first, last in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            if last - first >= self.shortest:  # no window fits between unknown words otherwise
                self._stream(word[first:last].tolist(), first, hit, found)
        return hit, found

    def _stream(self, words: list[int], first: int, hit: np.ndarray, found: set[int]) -> None:
        nxt, link, length = self.next, self.link, self.length
        state = matched = 0
        for at, word in enumerate(words, first + 1):
            while state and word not in nxt[state]:
                state = link[state]
                matched = length[state]
            if word in nxt[state]:
                state = nxt[state][word]
                matched += 1
            if matched >= self.shortest:
                for size in self.sizes:
                    if size > matched:
                        break
                    if items := self.windows.get(self._holder(state, size), {}).get(size):
                        hit[at - size : at] = True
                        found |= items


class Passages(NamedTuple):
    """Test items of one block: pairs of item id and word hashes."""

    items: list[tuple[object, np.ndarray]]
    words: int


def item_blocks(items: DataFrame, item_id: str, text: str) -> Iterator[Passages]:
    """Test items in blocks of about BLOCK_WORDS words; items without words are left out."""
    block, words = [], 0
    for row in items.select(item_id, text).toLocalIterator():
        hashes = hash_words(find_words(pa.array([row[1]], pa.string()), ALPHANUMERIC))
        if len(hashes):
            block.append((row[0], hashes))
            words += len(hashes)
        if words >= BLOCK_WORDS:
            yield Passages(block, words)
            block, words = [], 0
    if block:
        yield Passages(block, words)


def find_passages(documents: DataFrame, items: DataFrame, window: int = 10, text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents with the test items they repeat, as columns n_words, hits and items.

    hits: the byte ranges of the text whose words lie in a window of `window`
    item words (an item of fewer words is one window), as first, last (exclusive)
    and words. items: the ids, as text, of the items with such a window. Upper
    and lower case A-Z are the same; words hold digits, letters and everything
    beyond ASCII. NULL and wordless texts have no hits; without items nothing has.
    Columns named n_words, hits or items are replaced.
    """
    documents = documents.drop("n_words", "hits", "items")
    hit_type = "array<struct<first:long,last:long,words:long>>"
    out = documents.withColumns({"n_words": F.lit(0).cast("long"), "hits": F.array().cast(hit_type),
                                 "items": F.array().cast("array<string>")})
    schema = out.schema

    def matched(automaton: Automaton):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for batch in slices(whole, text):
                    yield mark(batch, automaton, text)
        return run

    blocks = 0
    for block in item_blocks(items, item_id, item_text):
        blocks += 1
        out = out.mapInArrow(matched(Automaton(block.items, window)), schema)
    if not blocks:
        words = F.regexp_count(F.lower(text), F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"))
        out = out.withColumn("n_words", F.coalesce(words, F.lit(0)).cast("long"))
    return out


def mark(batch: pa.RecordBatch, automaton: Automaton, text: str) -> pa.RecordBatch:
    """The batch with the automaton's matches added to those it has."""
    words = find_words(batch.column(batch.schema.get_field_index(text)), ALPHANUMERIC)
    hashes = hash_words(words)
    hits = batch.column(batch.schema.get_field_index("hits")).to_pylist()
    items = batch.column(batch.schema.get_field_index("items")).to_pylist()
    for i, (first, last) in enumerate(zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist(), strict=True)):
        if last - first < automaton.shortest:
            continue
        hit, found = automaton.match(hashes[first:last])
        if found:
            starts = words.starts[first:last] - words.text_offsets[i]
            ends = words.ends[first:last] - words.text_offsets[i]
            for old in hits[i]:
                hit |= (starts >= old["first"]) & (ends <= old["last"])
            edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]])))
            hits[i] = [{"first": int(starts[a]), "last": int(ends[b - 1]), "words": int(b - a)}
                       for a, b in zip(edges[::2], edges[1::2], strict=True)]
            items[i] = items[i] + [str(automaton.ids[k]) for k in found]
    new = {"n_words": pa.array(np.diff(words.offsets)), "hits": hits, "items": items}
    return pa.RecordBatch.from_arrays(
        [pa.array(new[f.name], f.type) if f.name in new else batch.column(i) for i, f in enumerate(batch.schema)],
        schema=batch.schema)


def remove_passages(documents: DataFrame, items: DataFrame, window: int = 10, max_coverage: float = 0.5,
                    text: str = "text", item_text: str = "text") -> DataFrame:
    """Documents without the passages of test items they repeat.

    Every hit is cut from the text, with what stands between its words. A document
    goes altogether when hits cover more than `max_coverage` of its words. Other
    documents, NULL texts included, stay as they are, and so do all other columns.
    """
    names = documents.columns
    numbered, text = documents.toDF(*(f"__{i}" for i in range(len(names)))), f"__{names.index(text)}"
    found = find_passages(numbered, items, window, text, item_text=item_text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            texts, hits = batch.column(at).to_pylist(), batch.column(batch.schema.get_field_index("hits")).to_pylist()
            for i, ranges in enumerate(hits):
                if ranges:
                    raw, keep, last = texts[i].encode(), [], 0
                    for r in ranges:
                        keep.append(raw[last : r["first"]])
                        last = r["last"]
                    texts[i] = b"".join([*keep, raw[last:]]).decode()
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, f.type) if i == at else batch.column(i) for i, f in enumerate(batch.schema)],
                schema=batch.schema)

    hit_words = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["words"])
    kept = found.filter(hit_words <= max_coverage * F.col("n_words"))
    return kept.mapInArrow(cut, kept.schema).select(*numbered.columns).toDF(*names)


def benchmark_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stand in a ten-word passage of a benchmark item, and in which items."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = find_passages(documents, items)
    ids = F.array_sort(F.array_distinct("items"))
    return found.select(
        "doc_id", "n_words",
        F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["words"]).alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))
