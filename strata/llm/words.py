"""Words of whole Arrow batches of texts, found and hashed with numpy.

Texts are UTF-8 bytes; A-Z is lower-cased and nothing else. A word is a run of
bytes that are no separators, and never crosses from one text into the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words that end at white space.
BETWEEN_SPACES = np.ones(256, dtype=bool)
BETWEEN_SPACES[[9, 10, 11, 12, 13, 32]] = False

#: Bytes of words made of digits, a-z and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

#: Bytes of text handled at once; a longer single text is handled alone.
SLICE_BYTES = 1 << 20

_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


class Words(NamedTuple):
    """Word w covers data[starts[w]:ends[w]]; text i has words offsets[i] to offsets[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_offsets: np.ndarray


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each starts; NULL is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(at) == 0:
        at = np.zeros(1, dtype=np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if data is not None else np.empty(0, np.uint8)
    return raw, at - at[0]


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of at most `most` bytes of text, or one row if that is longer."""
    _, at = text_bytes(batch.column(batch.schema.get_field_index(column)))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(at, at[first] + most, side="right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def find_words(texts: pa.Array, is_word: np.ndarray) -> Words:
    raw, at = text_bytes(texts)
    data = np.zeros(len(raw) + 8, dtype=np.uint8)
    data[: len(raw)] = LOWER[raw]
    inside = is_word[data[: len(raw)]]
    before = np.empty_like(inside)
    before[1:] = inside[:-1]
    after = np.empty_like(inside)
    after[:-1] = inside[1:]
    if len(inside):
        before[at[:-1][at[:-1] < len(inside)]] = False
        after[at[1:][at[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, starts, ends, np.searchsorted(starts, at), at)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(32))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of every word, eight bytes at a time."""
    if not len(words.starts):
        return np.empty(0, dtype=np.uint64)
    eight = np.ndarray(len(words.data) - 7, dtype="<u8", buffer=words.data, strides=(1,))
    left = words.ends - words.starts
    hashes = mix(left.astype(np.uint64))
    live, at = slice(None), words.starts
    while True:
        hashes[live] = mix(hashes[live] ^ (eight[at] & _FIRST_BYTES[np.minimum(left, 8)]))
        longer = left > 8
        if not longer.any():
            return hashes
        live = np.flatnonzero(longer) if isinstance(live, slice) else live[longer]
        at, left = at[longer] + 8, left[longer] - 8


def chain(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of `length` neighbours, whatever text they lie in."""
    runs = max(0, len(hashes) - length + 1)
    out = hashes[:runs]
    for k in range(1, length):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + runs])
    return out


def shingles(words: Words, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word shingles of every text, and where each text's start.

    A text of fewer words than `length`, but not none, has one shingle: all of them.
    """
    counts = np.diff(words.offsets)
    runs = chain(hashes, length)
    number = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    at = np.concatenate([[0], np.cumsum(number)])
    text = np.repeat(np.arange(len(counts)), number)
    first = words.offsets[:-1][text] + np.arange(at[-1]) - at[:-1][text]
    out = np.empty(at[-1], dtype=np.uint64)
    whole = counts[text] >= length
    out[whole] = runs[first[whole]]
    for i in np.flatnonzero((counts > 0) & (counts < length)):
        out[at[i]] = chain(hashes[words.offsets[i] : words.offsets[i + 1]], int(counts[i]))[0]
    return out, at
