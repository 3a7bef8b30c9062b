"""Repairs of conversations, against a search through all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random
from collections import Counter

from strata.llm import conversations as C

SCHEMA = "conv_id long, turn long, role string, text string, score double"
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        found.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(rows):
    """(cost, edits, repaired turns) by trying edits in order of cost, then of the alphabet."""
    found, heap, done = faults(rows), [(0, "", 0, 0, ())], set()
    while True:
        cost, edits, i, state, out = heapq.heappop(heap)
        if i == len(rows) and state in (0, 3):
            return cost, edits, out
        if (i, state) in done:
            continue
        done.add((i, state))
        steps = [(3, "I", i, r, (r, "")) for r in ("user", "assistant")]
        if i < len(rows):
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, state, out))
            if found[i] not in ("blank", "duplicate"):
                more, (_, role, text) = 3 * (found[i] == "truncated"), rows[i]
                steps += [(more, "K", i + 1, role, (role, text))] + [(more + 3, "R", i + 1, r, (r, text)) for r in ("user", "assistant")]
        for more, edit, at, role, turn in steps:
            if (state, role[:1]) in NEXT:
                heapq.heappush(heap, (cost + more, edits + edit, at, NEXT[state, role[:1]], (*out, turn)))


def test_grammar_gives_the_cheapest_repair_of_every_word():
    rng = random.Random(3)
    words = ["".join(rng.choice("suaauauaxSUAXd") for _ in range(rng.randint(0, 9))) for _ in range(1500)]
    grammar = C.Grammar()
    for _ in range(3):
        pairs = Counter("".join(p) for w in words for s in [grammar.write(w)] for p in zip(s, s[1:]))
        for pair, _ in pairs.most_common(20):
            grammar.add(pair)
    role = {"s": "system", "u": "user", "a": "assistant", "x": "tool", "d": "user"}
    for word in words:
        rows = [(i, role[c.lower()], "" if c == "d" else f"turn {i}" + "." * c.islower()) for i, c in enumerate(word)]
        assert grammar.repair(word) == cheapest(rows)[:2], word


def test_repairs_of_odd_conversations(spark):
    rng, rows = random.Random(4), []
    for conversation in range(60):
        for turn in range(rng.randint(1, 8)):
            row = (conversation, rng.choice([turn, turn, turn, 3 * turn, None]), rng.choice(["user", "assistant", "assistant", "system", "tool", "", None]),
                   rng.choice([None, "", " \n", "Yes.", "No", "Why? ", f"Turn {turn}."]), 0.5)
            rows += [row] * rng.choice([1, 1, 1, 2])
    rows += [(99, i, ("user", "assistant")[i % 2], f"Line {i}.", 0.5) for i in range(3000)]
    repairs = {r.conv_id: r for r in C.repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(repairs) == len({r[0] for r in rows})
    for conversation, got in repairs.items():
        own = sorted(((t, " " if r is None else r, " " if x is None else x) for c, t, r, x, _ in rows if c == conversation),
                     key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
        cost, edits, out = cheapest(own)
        assert (got.cost, got.audit) == (cost, edits)
        assert got.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest()
        found, turns = Counter(faults(own)), {t for t, *_ in own if t is not None}
        assert (got.blank, got.duplicate, got.truncated) == (found["blank"], found["duplicate"], found["truncated"])
        assert got.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        assert got.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))


def test_repaired_turns_are_a_good_conversation(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hello?", 0.1), (1, 1, "user", "Are you there?", 0.1), (1, 2, "assistant", "", 0.1)], SCHEMA)
    repaired = C.repaired_turns(turns, C.find_repairs(turns)).orderBy("turn").collect()
    assert [(r.turn, r.role, r.text) for r in repaired] == [(0, "user", "Hello?"), (1, "assistant", "Are you there?")]


def test_no_conversations(spark):
    assert C.repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
