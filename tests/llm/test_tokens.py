"""Encoding and aligning tokens, against the tokenizers' own libraries and a plain walk over the tokens."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from strata.llm import alignment, pieces

FOLDER = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, groups string, row long"
ODD = [None, "", " ", "  a  b", "▁x▁▁y", "\x00\n\t", "é😀ａ中文梦　", "a" * 500, "ab " * 30 + "x" * 100 + "中" * 90, "<s> </s> <0x41>",
       "<|endoftext|>", "=-" * 200, "   " * 60, "same text", "same text"]


def read(name):
    with open(os.path.join(FOLDER, name), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return ODD + ["".join(rng.choice("ab  ▁\n\té中😀theing.,-=0123") for _ in range(rng.randint(1, 200))) for _ in range(300)] + [
        " ".join("".join(rng.choice("etaoinshr") for _ in range(rng.randint(1, 9))) for _ in range(20_000))]


@pytest.fixture(scope="module")
def rows(spark, texts):
    return spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)], SCHEMA)


def test_pieces_equal_the_library(rows, texts):
    model = read("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_proto=model)
    got = {r.doc_id: r for r in pieces.encode_pieces(rows, model).collect()}
    for i, text in enumerate(texts):
        wanted = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(got[i].ids, "<u4").tolist() == wanted
        assert got[i].decoded == library.decode(wanted)


def test_any_ids_decode_as_in_the_library():
    own, rng = pieces.pieces_of(read("piece_bpe_32k.model")), random.Random(2)
    for _ in range(2000):
        ids = [rng.choice([rng.randrange(32_000), rng.randrange(3, 259)]) for _ in range(rng.randrange(9))]
        assert own.decode(np.array(ids, "<u4").tobytes()) == own.library.decode(ids)


def test_merge_path_takes_equal_steps():
    rng = np.random.default_rng(3)
    for _ in range(50):
        a, b = (np.unique(rng.integers(1, 300, rng.integers(1, 200))) for _ in "ab")
        order = sorted([(x, 0) for x in a] + [(x, 1) for x in b])
        at_a, at_b = alignment.merge_path(a, b, 7)
        for steps, i, j in zip([*range(0, len(order), 7), len(order)], at_a, at_b, strict=True):
            assert (i, j) == (sum(k == 0 for _, k in order[:steps]), sum(k == 1 for _, k in order[:steps]))


def walk(text, first, letters, second):
    """Groups and overlaps of one text, token by token."""
    if not text:
        return None
    ids = [first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)]
    names = [[bytes(letters[c] for c in first.id_to_token(i)) for i in ids[0]],
             [bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]]]
    if any(b"".join(n) != (" " + text).encode() for n in names):
        return None
    spans = [[(int(e) - len(p), int(e), i) for e, p, i in zip(np.cumsum([*map(len, n)]), n, own, strict=True)] for n, own in zip(names, ids, strict=True)]
    both, links, j = {e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]}, [], 0
    for start, end, a in spans[0]:
        while spans[1][j][1] <= start:
            j += 1
        links += [(a, i) for s, e, i in spans[1][j : j + 40] if s < end and e > start]
    written = []
    for own in spans:
        parts, part = [], []
        for _, end, i in own:
            part.append(str(i))
            if end in both:
                parts.append(",".join(part))
                part = []
        written.append(parts)
    return len(ids[0]), len(ids[1]), len(both), ";".join(map("|".join, zip(*written, strict=True))), links


def test_alignment_equals_a_walk_over_the_tokens(rows, texts):
    first, second = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json")), SentencePieceProcessor(model_proto=read("piece_bpe_32k.model"))
    first.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    wanted = [walk(t, first, letters, second) for t in texts]
    aligned = alignment.align_tokenizers(rows, read("byte_bpe_50k.json"), read("piece_bpe_32k.model"))
    rated = {r.doc_id: r for r in alignment.rate_links(aligned.withColumn("row", F.col("doc_id"))).collect()}
    count = Counter(link for w in wanted if w for link in set(w[4]))
    most = defaultdict(int)
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    assert wanted[4] is None and sum(w is None for w in wanted) < 300
    for i, w in enumerate(wanted):
        r = rated[i]
        if w is None:
            assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) == (0, 0, 0, 0, "", 0, 0)
        else:
            assert (r.n_a, r.n_b, r.n_groups, r.groups, r.n_links) == (*w[:4], len(w[4]))
            assert (r.n_best, r.count_sum) == (sum(count[x] == most[x[0]] for x in w[4]), sum(count[x] for x in w[4]))


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert alignment.align_tokenizers(none, read("byte_bpe_50k.json"), read("piece_bpe_32k.model")).count() == 0
    assert pieces.encode_pieces(none, read("piece_bpe_32k.model")).count() == 0
