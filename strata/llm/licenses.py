"""Licence notices in documents.

Notices are known as templates. Winnowed fingerprints of their words lie in an inverted
index; fingerprints found in a document propose a template and a place, and an
alignment along that place, with room for a few words more or less, tells how much of
the notice is there and where. Whole licence texts are aligned piece by piece, and pieces
found in order make one notice.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import ALPHANUMERIC, chain, find_words, hash_words, slices

#: Notices by licence, as their licences word them. What stands in braces names the licence and must be there word for word.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the {Apache License, Version 2.0}.",
        "Licensed under the {Apache License, Version 2.0} (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
                "this work."],
    "reserved": ["All rights reserved."],
}
for _short, _long, _versions in (("GPL", "GNU General Public License", ("2", "3")), ("AGPL", "GNU Affero General Public License", ("3",)),
                                 ("LGPL", "GNU Lesser General Public License", ("2.1", "3"))):
    _free = f"This program is free software: you can redistribute it and/or modify it under the terms of the {{{_long}}} as " \
            "published by the Free Software Foundation"
    NOTICES[_short] = [_free, f"This work is licensed under the {{{_long}}}."]
    for _version in _versions:
        _name = f"{_short}-{_version if '.' in _version else _version + '.0'}"
        NOTICES[_name] = [f"This work is licensed under the {{{_long}, version {_version}}}.",
                          f"{_free}, {{version {_version} of the License}}."]
        NOTICES[f"{_name}-or-later"] = [
            f"{_free}, either {{version {_version} of the License, or (at your option) any later version}}."]
for _short, _long in {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    NOTICES[f"CC-{_short}"] = [f"This work is licensed under a {{Creative Commons {_long} License}}."]
    for _version, _area in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")):
        _named = _long if _version == "4.0" else _long.replace("Derivatives", "Derivs")
        NOTICES[f"CC-{_short}-{_version}"] = [
            f"Licensed under {{CC {_short} {_version}}}.",
            f"This work is licensed under a {{Creative Commons {_named} {_version}}} {_area} License."]

for _path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
    NOTICES[_path.stem] = [*NOTICES.get(_path.stem, []), _path.read_text(encoding="utf-8")]

GRAM_WORDS = 3
#: Of so many fingerprints in a row, one at least is in the index.
WINDOW = 4
#: Words by which a copy may run ahead of its template or fall behind.
BAND = 4
#: Words in a piece of a long template, and words that may be inserted between two pieces.
PIECE_WORDS, BETWEEN_PIECES = 20, 100
NOTICE = "array<struct<license:string,coverage:double,words:int,first:int,last:int>>"


def words_of(text: str) -> np.ndarray:
    return hash_words(find_words(pa.array([text]), ALPHANUMERIC))


def holds(words: list[int], name: list[int]) -> bool:
    """Whether a name stands among the words, with nothing in between."""
    return any(words[i : i + len(name)] == name for i in range(len(words) - len(name) + 1))


class Index:
    """Winnowed fingerprints of all templates, sorted, with their places."""

    def __init__(self, notices: dict[str, list[str]]) -> None:
        self.templates = [(name, words_of(text).tolist(), [words_of(n).tolist() for n in re.findall(r"\{(.*?)\}", text, re.S)])
                          for name, texts in notices.items() for text in texts]
        self.templates = [t for t in self.templates if len(t[1]) >= GRAM_WORDS]
        #: Template, place in it and words of every piece; templates of up to two pieces stay whole.
        self.pieces = []
        for number, (_, words, _) in enumerate(self.templates):
            count = len(words) // PIECE_WORDS if len(words) > 2 * PIECE_WORDS else 1
            cuts = [len(words) * i // count for i in range(count + 1)]
            self.pieces += [(number, a, words[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        entries = set()
        for number, (_, _, words) in enumerate(self.pieces):
            grams = chain(np.array(words, dtype=np.uint64), GRAM_WORDS).tolist()
            for start in range(max(1, len(grams) - WINDOW + 1)):
                gram, place = min((g, -p) for p, g in enumerate(grams[start : start + WINDOW], start))
                entries.add((gram, number, -place))
        entries = sorted(entries)
        self.grams = np.array([e[0] for e in entries], dtype=np.uint64)
        self.places = [e[1:] for e in entries]

    def proposals(self, grams: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(place in the text, piece, place in the piece) of every fingerprint found."""
        low = np.searchsorted(self.grams, grams)
        for at in np.flatnonzero(self.grams[np.minimum(low, len(self.grams) - 1)] == grams).tolist():
            for entry in range(int(low[at]), int(np.searchsorted(self.grams, grams[at], side="right"))):
                yield at, *self.places[entry]


def align(template: list[int], words: list[int], shift: int) -> tuple[int, int, int]:
    """Most template words found in order along a band, and the first and last (exclusive) word of the tightest such match.

    Template word i is looked for at words shift + i - BAND to shift + i + BAND.
    """
    width = 2 * BAND + 1
    row = [(0, 0, 0)] * (width + 1)  # (matches, first word, -last word): more, then later, then shorter
    for i, word in enumerate(template):
        new = []
        for k in range(width):
            j = shift + i - BAND + k
            best = max(row[k + 1], new[-1]) if new else row[k + 1]
            if 0 <= j < len(words) and words[j] == word:
                matches, first, _ = row[k]
                best = max(best, (matches + 1, first if matches else j, -(j + 1)))
            new.append(best)
        row = [*new, (0, 0, 0)]
    matches, first, last = max(row)
    return matches, first, -last


def joined(found: list[tuple[int, int, int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Matched words, first and last (exclusive) word of the best row of pieces up to each piece found.

    Pieces are (first word, last, matches, place in the template, length).
    """
    found, rows, oldest = sorted(found), [], 0
    reach = max(place + length for *_, place, length in found) + BETWEEN_PIECES
    for first, end, matches, place, length in found:
        while oldest < len(rows) and found[oldest][1] < first - reach:
            oldest += 1
        best = (0, first)
        for (_, end_, _, place_, length_), (matches_, first_) in zip(found[oldest : len(rows)], rows[oldest:], strict=True):
            if place_ < place and end_ <= first <= end_ + place - place_ - length_ + BETWEEN_PIECES:
                best = max(best, (matches_, first_))
        rows.append((best[0] + matches, best[1]))
        yield rows[-1][0], rows[-1][1], end


def notices_in(words: np.ndarray, index: Index, least: float) -> list[tuple[str, float, int, int, int]]:
    """Notices among a text's words, best first where they overlap; then in order."""
    spots: dict[int, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
    for at, piece, place in index.proposals(chain(words, GRAM_WORDS)):
        spots[index.pieces[piece][0]][piece].add(at - place)
    if not spots:
        return []
    listed, found = words.tolist(), []
    for number, pieces in spots.items():
        name, template, names = index.templates[number]
        if sum(len(index.pieces[p][2]) for p in pieces) < least * len(template):
            continue  # too few pieces to be enough, even if each were complete
        parts = []
        for piece, shifts in pieces.items():
            _, place, part = index.pieces[piece]
            last = None
            for shift in sorted(shifts):
                if last is not None and shift - last <= BAND // 2:
                    continue  # the band around the last shift covers this one
                last = shift
                matches, first, end = align(part, listed, shift)
                if 2 * matches >= len(part):
                    parts.append((first, end, matches, place, len(part)))
        for matches, first, end in joined(parts) if parts else ():
            if (matches >= least * len(template) and (len(template) > 5 or matches == end - first == len(template))
                    and all(holds(listed[first:end], n) for n in names)):
                found.append((matches, matches / len(template), name, first, end))
    out, taken = [], []
    for matches, coverage, name, first, end in sorted(found, key=lambda f: (-f[0] * f[1], f[3], f[2])):
        if all(end <= a or first >= b for a, b in taken):
            taken.append((first, end))
            out.append((name, coverage, matches, first, end))
    return sorted(out, key=lambda f: f[3])


def find_notices(documents: DataFrame, notices: dict[str, list[str]] | None = None, least: float = 0.8,
                 text: str = "text") -> DataFrame:
    """Documents with `notices`: licence, share of the template found, matched words, and the span in code points.

    Templates of five words or fewer must stand word for word, others by `least` of their words.
    Pieces of long templates count when half of their words are there, so a long insertion may cost half a piece.
    What a template has in braces must be there without a word more or less.
    Letter case and punctuation don't count. NULL and empty texts have none. Of notices
    that overlap, the one that matches best stays. A column named notices is replaced.
    """
    index = Index(NOTICES if notices is None else notices)
    out = documents.withColumn("notices", F.array().cast(NOTICE))
    schema = out.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, text):
                words = find_words(batch.column(batch.schema.get_field_index(text)), ALPHANUMERIC)
                hashes = hash_words(words)
                grams = np.isin(chain(hashes, GRAM_WORDS), index.grams)
                some = set(np.searchsorted(words.offsets, np.flatnonzero(grams), side="right").tolist())
                rows = []
                for i in range(batch.num_rows):
                    a, b = int(words.offsets[i]), int(words.offsets[i + 1])
                    found = notices_in(hashes[a:b], index, least) if i + 1 in some else []
                    start = words.text_offsets[i]
                    place = lambda p, start=start: len(words.data[start:p].tobytes().decode("utf-8", "replace"))
                    rows.append([{"license": name, "coverage": coverage, "words": matches,
                                  "first": place(words.starts[a + first]), "last": place(words.ends[a + end - 1])}
                                 for name, coverage, matches, first, end in found])
                at = batch.schema.get_field_index("notices")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows, batch.schema.field(at).type) if i == at else c for i, c in enumerate(batch.columns)],
                    schema=batch.schema)
    return out.mapInArrow(run, schema) if index.templates else out


def license_notices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents: which licence, how complete and where."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return find_notices(documents).select("doc_id", F.inline("notices"))
