"""Encoding and decoding with merge-type SentencePiece vocabularies.

A text is cut into words that begin with their spaces; no piece reaches from one word
into the next. In a word, every two neighbouring symbols that form a piece together wait
in an agenda. The pair with the best score is merged, the leftmost of equals, until no
pair is left. Letters outside the vocabulary become their UTF-8 bytes.

Ids are kept as little-endian unsigned 32-bit integers in one binary value, begin and
end included. NULL texts are empty ones, and empty texts have only those two ids.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from strata.llm.words import slices

#: Decoding gives one sign for every byte that belongs to no letter.
codecs.register_error("sign for each byte", lambda e: ("\ufffd" * (e.end - e.start), e.end))

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Words of more letters than this are merged one by one, with an agenda of their own.
LONG_WORD = 48
#: Words whose ids a worker remembers.
KNOWN_WORDS = 300_000
#: The rank of two symbols that form no piece.
NO_PIECE = np.int32((1 << 31) - 1)


class Pieces:
    """A vocabulary read from the bytes of its model file.

    Fails for models whose results this method can't give: those that change texts before
    cutting them, lack pieces for single bytes or hold unused pieces.
    """

    def __init__(self, model: bytes) -> None:
        self.library = library = SentencePieceProcessor(model_proto=model)
        self.size = size = library.get_piece_size()
        names = [library.id_to_piece(i) for i in range(size)]
        if library.normalize(" AＡ  ﬁ ") != f"{SPACE}{SPACE}AＡ{SPACE}{SPACE}ﬁ{SPACE}":
            raise ValueError("the model normalises its texts")
        if any(map(library.is_unused, range(size))):
            raise ValueError("the model has unused pieces")
        number = {n: i for i, n in enumerate(names)
                  if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))}
        if any(SPACE in n.lstrip(SPACE) for n in number):
            raise ValueError("the model has pieces that reach over the end of a word")
        byte = {int(names[i][3:-1], 16): i for i in range(size) if library.is_byte(i)}
        if len(byte) < 256:
            raise ValueError("the model has no pieces for single bytes")
        self.byte = np.array([byte[b] for b in range(256)], dtype=np.uint32)
        self.text = [n.replace(SPACE, " ").encode() if n in number else b"" for n in names]
        for b, i in byte.items():
            self.text[i] = bytes([b])
        self.text[library.unk_id()] = " ⁇ ".encode()
        self.opens_word = {i for n, i in number.items() if n[0] == SPACE}
        # a letter outside the vocabulary is the symbol size + its code point
        self.letter = np.arange(size, size + 0x110000, dtype=np.int32)
        for n, i in number.items():
            if len(n) == 1:
                self.letter[ord(n)] = i
        symbol = lambda part: number.get(part, self.letter[ord(part)] if len(part) == 1 else None)
        merges = {}
        for n, i in number.items():
            for cut in range(1, len(n)):
                left, right = symbol(n[:cut]), symbol(n[cut:])
                if left is not None and right is not None:
                    merges[int(left) << 32 | int(right)] = (library.get_score(i), i)
        ranks = {score: rank for rank, score in enumerate(sorted({s for s, _ in merges.values()}, reverse=True))}
        self.merges = {pair: (ranks[score], i) for pair, (score, i) in merges.items()}
        self.pairs = np.array(sorted(merges), dtype=np.int64)
        self.ranks, self.merged = np.array([self.merges[p] for p in self.pairs.tolist()], dtype=np.int32).T.copy()
        self.begin, self.end = (np.array([i], dtype="<u4").tobytes() for i in (library.bos_id(), library.eos_id()))
        self.known: dict[str, bytes] = {}

    def candidates(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of every pair's score and the piece that it forms; NO_PIECE where it forms none."""
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NO_PIECE), self.merged[at]

    def merge_together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of many words and the word of each; every step takes the top of all agendas."""
        symbol = self.letter[np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)]
        word = np.repeat(np.arange(len(words), dtype=np.int32), np.fromiter(map(len, words), np.int64, len(words)))
        rank, piece = np.full(len(symbol), NO_PIECE), np.zeros(len(symbol), dtype=np.int32)
        inner = np.flatnonzero(word[1:] == word[:-1])
        rank[inner], piece[inner] = self.candidates(symbol[inner], symbol[inner + 1])
        ready = []
        while len(symbol):
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
            live = best < NO_PIECE
            if not live.all():
                ready.append((symbol[~live], word[~live]))
                symbol, word, rank, piece, best = (a[live] for a in (symbol, word, rank, piece, best))
                if not len(symbol):
                    break
            top = np.flatnonzero(rank == best)
            top = top[np.concatenate([[True], word[top[1:]] != word[top[:-1]]])]
            symbol[top] = piece[top]
            keep = np.ones(len(symbol), dtype=bool)
            keep[top + 1] = False
            symbol, word, rank, piece = (a[keep] for a in (symbol, word, rank, piece))
            at = top - np.arange(len(top))
            new = np.concatenate([at, at[at > 0] - 1])
            rank[new] = NO_PIECE
            new = new[new + 1 < len(word)]
            new = new[word[new] == word[new + 1]]
            rank[new], piece[new] = self.candidates(symbol[new], symbol[new + 1])
        symbols, of = (np.concatenate(a) for a in zip(*ready, strict=True))
        order = np.argsort(of, kind="stable")
        return symbols[order], of[order]

    def merge_alone(self, word: str) -> np.ndarray:
        """Symbols of one long word, in time proportional to its length but for the agenda's order."""
        symbol = self.letter[np.frombuffer(word.encode("utf-32-le"), dtype=np.uint32)].tolist()
        after, before = list(range(1, len(symbol) + 1)), list(range(-1, len(symbol) - 1))

        def entry(a: int) -> tuple | None:
            b = after[a]
            found = self.merges.get(symbol[a] << 32 | symbol[b]) if b < len(symbol) else None
            return found and (found[0], a, b, symbol[a], symbol[b], found[1])

        agenda = [e for e in map(entry, range(len(symbol))) if e]
        heapify(agenda)
        while agenda:
            _, a, b, left, right, piece = heappop(agenda)
            if symbol[a] != left or symbol[b] != right or after[a] != b:
                continue  # a neighbour was merged meanwhile
            symbol[a], symbol[b], after[a] = piece, -1, after[b]
            if after[b] < len(symbol):
                before[after[b]] = a
            for start in (before[a], a):
                if start >= 0 and (e := entry(start)):
                    heappush(agenda, e)
        return np.array([s for s in symbol if s >= 0], dtype=np.int64)

    def spell(self, symbols: np.ndarray, word: np.ndarray, words: int) -> list[bytes]:
        """The ids of every word, with bytes for letters that no piece holds."""
        strange = symbols >= self.size
        code = symbols - self.size
        number = np.where(strange, 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000), 1)
        ids = np.repeat(symbols, number).astype("<u4")
        letters = code[strange].astype("<u4").tobytes().decode("utf-32-le").encode()
        ids[np.repeat(strange, number)] = self.byte[np.frombuffer(letters, dtype=np.uint8)]
        end = 4 * np.cumsum(np.bincount(word, number, words)).astype(np.int64)
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *end[:-1].tolist()], end.tolist(), strict=True)]

    def learn(self, words: list[str]) -> None:
        """Find the ids of new words, and check them against the library."""
        short, long = [w for w in words if len(w) <= LONG_WORD], [w for w in words if len(w) > LONG_WORD]
        if short:
            self.known.update(zip(short, self.spell(*self.merge_together(short), len(short)), strict=True))
        for w in long:
            symbols = self.merge_alone(w)
            self.known[w] = self.spell(symbols, np.zeros(len(symbols), dtype=np.int64), 1)[0]
        # the library puts the first space before a word itself; a single space has nothing to merge
        words = [w for w in words if w != SPACE]
        wanted = self.library.encode([w[1:] for w in words], num_threads=1)
        if np.fromiter(chain.from_iterable(wanted), "<u4").tobytes() != b"".join(map(self.known.__getitem__, words)):
            raise ValueError("the sentencepiece library gives other ids for these texts")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        cut = [WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = list(set().union(*cut).difference(self.known))
        self.learn(new)
        out = [b"".join([self.begin, *map(self.known.__getitem__, words), self.end]) for words in cut]
        for w in new:
            if len(w) > LONG_WORD:
                del self.known[w]
        return out

    def decode(self, ids: bytes) -> str:
        """The text of the ids; the space that encoding puts first is taken off again."""
        numbers = np.frombuffer(ids, dtype="<u4").tolist()
        text = b"".join(map(self.text.__getitem__, numbers))
        if next(filter(self.text.__getitem__, numbers), None) in self.opens_word:
            text = text[1:]
        return text.decode(errors="sign for each byte")


@lru_cache(maxsize=2)
def pieces_of(model: bytes) -> Pieces:
    return Pieces(model)


def encode_pieces(documents: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of every text under the model whose file's bytes are given: key, ids and decoded, the text of the ids.

    Ids that the sentencepiece library gives otherwise fail the job.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(model)
        for whole in batches:
            for batch in slices(whole, "text"):
                ids = pieces.encode(batch.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary()), pa.array(map(pieces.decode, ids), pa.string())],
                                                 names=["key", "ids", "decoded"])

    return rows.mapInArrow(encode, f"key {rows.schema['key'].dataType.simpleString()}, ids binary, decoded string").withColumnRenamed("key", key)


def document_pieces_job(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Number and checksum of every document's pieces, and the checksum of the text they decode to."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return encode_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), model).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
