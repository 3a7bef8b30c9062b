"""Repair of damaged conversations at the least cost.

A good conversation has one system turn or none, then user and assistant in turns, the
assistant last. Every turn becomes a letter for its role and fault, every conversation a
word. Frequent pairs of neighbouring letters are replaced by symbols of their own, round
by round, so that all conversations share one small grammar. For each symbol a matrix says
what it costs at least to get from one state of the dialogue to another, and by which
edits. A symbol's matrix follows from those of its two parts, and a conversation's repair
from the few symbols it is written in.

Edits: K keeps a turn, R gives it the role that is due (user or assistant), D deletes it, I
inserts an empty turn of the role that is due. Repairs of equal cost are told apart by their
edits, the first in the alphabet wins.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.llm.tables import stored

RELABEL, DELETE, INSERT, CUT_SHORT = 3, 4, 3, 3
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
KEEP = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "x": {}}
#: Who is due in each state.
DUE = [USER, USER, ASSISTANT, USER]
ROLE = {USER: "user", ASSISTANT: "assistant"}
#: A letter for each role (x: any other) of whole turns, the same in capitals for turns cut short, and d for turns that must go.
LETTERS = "suaxSUAXd"
#: Pairs that become symbols in one round, and the most rounds.
PAIRS, ROUNDS = 64, 8


class Way(NamedTuple):
    """The cheapest way from one state to another: cost, place among the ways from the same state by edits, and the edits.

    The edits are a text, or two parts that each are edits again.
    """

    cost: int
    place: int
    edits: str | tuple


def placed(ways: dict[int, tuple]) -> dict[int, Way]:
    """Ways to all states from one, by (cost, sort key, edits), with their places in the alphabet."""
    order = sorted(ways, key=lambda s: ways[s][1])
    return {s: Way(ways[s][0], i, ways[s][2]) for i, s in enumerate(order)}


def letter_matrix(letter: str) -> list[dict[int, Way]]:
    """For each state, the ways to others over one turn: turns inserted before it, then its own edit."""
    role, extra = letter.lower(), CUT_SHORT if letter.isupper() else 0
    rows = []
    for start in STATES:
        found: dict[int, tuple] = {}
        state, cost, edits = start, 0, ""
        for _ in range(3):
            steps = [(state, DELETE, "D")]
            if letter != "d":
                steps.append((DUE[state], RELABEL + extra, "R"))
                if state in KEEP[role]:
                    steps.append((KEEP[role][state], extra, "K"))
            for end, more, edit in steps:
                way = (cost + more, edits + edit)
                if end not in found or way < found[end][:2]:
                    found[end] = (*way, way[1])
            state, cost, edits = DUE[state], cost + INSERT, edits + "I"
        rows.append(placed(found))
    return rows


def after(ways: dict[int, Way], matrix: list[dict[int, Way]]) -> dict[int, Way]:
    """The cheapest ways that go on through a symbol.

    No way's edits begin with those of another way from the same state, so their places
    alone decide between ways of equal cost.
    """
    found: dict[int, tuple] = {}
    for middle, first in ways.items():
        for end, second in matrix[middle].items():
            way = (first.cost + second.cost, (first.place, second.place))
            if end not in found or way < found[end][:2]:
                found[end] = (*way, (first.edits, second.edits))
    return placed(found)


def spelled(edits: str | tuple) -> str:
    out, left = [], [edits]
    while left:
        part = left.pop()
        if isinstance(part, str):
            out.append(part)
        else:
            left += [part[1], part[0]]
    return "".join(out)


class Grammar:
    """Symbols for pairs of symbols, in the order they were found, each with its matrix."""

    def __init__(self) -> None:
        self.pairs: list[str] = []
        self.matrices = {c: letter_matrix(c) for c in LETTERS}

    def add(self, pair: str) -> None:
        left, right = (self.matrices[c] for c in pair)
        self.matrices[self.symbol(len(self.pairs))] = [after(ways, right) for ways in left]
        self.pairs.append(pair)

    @staticmethod
    def symbol(number: int) -> str:
        return chr(0x100 + number)

    def write(self, word: str) -> str:
        """The word in symbols; each pair is replaced everywhere before the next is looked for."""
        for number, pair in enumerate(self.pairs):
            if len(word) < 2:
                break
            word = word.replace(pair, self.symbol(number))
        return word

    def repair(self, word: str) -> tuple[int, str]:
        """The least cost of a repair, and its edits."""
        ways = {NOTHING: Way(0, 0, "")}
        for symbol in self.write(word):
            ways = after(ways, self.matrices[symbol])
        ends = {NOTHING: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
        cost, _, edits, rest = min((w.cost + INSERT * len(ends[s]), w.place, w.edits, ends[s]) for s, w in ways.items())
        return cost, spelled(edits) + rest


def learn_grammar(words: DataFrame) -> Grammar:
    """A grammar for words of `letters`, each with its `number` of conversations, from the frequent pairs of all of them."""
    grammar = Grammar()
    for _ in range(ROUNDS):
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pairs: Counter = Counter()
                for word, number in zip(batch["letters"].to_pylist(), batch["number"].to_pylist(), strict=True):
                    symbols = grammar.write(word)
                    for pair in zip(symbols, symbols[1:]):
                        pairs["".join(pair)] += number
                yield pa.RecordBatch.from_pydict({"pair": pa.array(pairs, pa.string()), "number": pa.array(pairs.values(), pa.int64())})

        found = (words.mapInArrow(count, "pair string, number long").groupBy("pair").agg(F.sum("number").alias("number"))
                 .filter("number > 1").orderBy(F.desc("number"), "pair").limit(PAIRS).collect())
        if not found:
            break
        for row in found:
            grammar.add(row.pair)
    return grammar


class Batches:
    """Rows of sorted Arrow batches, one conversation after the other, without holding more than a batch."""

    def __init__(self, batches: Iterator[pa.RecordBatch], columns: list[str]) -> None:
        self.batches, self.columns, self.kind = batches, ["conv_id", *columns], None
        self.rows = self.read()
        self.row = next(self.rows, None)

    def read(self) -> Iterator[tuple]:
        for batch in self.batches:
            self.kind = batch.schema.field("conv_id").type
            yield from zip(*(batch[c].to_pylist() for c in self.columns), strict=True)

    def turns(self, conversation: object) -> Iterator[tuple]:
        while self.row is not None and self.row[0] == conversation:
            row, self.row = self.row, next(self.rows, None)
            yield row[1:]

    def conversations(self) -> Iterator[tuple[object, Iterator[tuple]]]:
        while self.row is not None:
            turns = self.turns(conversation := self.row[0])
            yield conversation, turns
            for _ in turns:
                pass

    def tables(self, results: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
        """Results, each with its conv_id first, as Arrow batches."""
        while part := list(islice(results, 4096)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*part, strict=True), [self.kind, *types], strict=True)], names=["conv_id", *names])


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal"]
#: NULL turns come first; turns of equal number follow each other by role and text.
TURN_ORDER = ["turn", "role", "opening", "sum"]


def with_order(turns: DataFrame) -> DataFrame:
    """Turns with NULL roles and texts as one space, and what orders their texts."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.substring(text, 1, 32).alias("opening"), F.md5(text.cast("binary")).alias("sum"), text.alias("text"))


def find_faults(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its turns as `letters`, and how many of them have a fault.

    A turn's first fault counts: blank (white space only), duplicate (role and text came before),
    truncated (its last sign is none of . ! ?). gaps counts numbers missing between the first and
    the last turn, illegal the neighbours that no good conversation has. Texts stay where
    they are; only their checksums are sorted.
    """
    text, again = F.col("text"), Window.partitionBy("conv_id", "role", "sum").orderBy("turn")
    rows = with_order(turns).select(
        "conv_id", "turn", "role", "opening", "sum", (~text.rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        (~text.rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("truncated"))
    rows = (rows.repartition("conv_id").withColumn("duplicate", F.row_number().over(again) > 1)
            .sortWithinPartitions("conv_id", *TURN_ORDER))

    def faults(turns: Iterator[tuple]) -> tuple:
        letters, found, illegal, before, first, last, numbers = [], [0, 0, 0], 0, None, None, None, 0
        for turn, role, *own in turns:
            initial = role[:1]
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            if turn is not None and turn != last:
                first, last, numbers = turn if first is None else first, turn, numbers + 1
            fault = own.index(True) if True in own else None
            if fault is not None:
                found[fault] += 1
            letter = initial if initial and initial in "sua" else "x"
            letters.append("d" if fault in (0, 1) else letter.upper() if fault == 2 else letter)
        return "".join(letters), 0 if first is None else last - first + 1 - numbers, *found, illegal

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = Batches(batches, ["turn", "role", "blank", "duplicate", "truncated"])
        yield from source.tables(((c, *faults(own)) for c, own in source.conversations()), ["letters", *COUNTS],
                                 [pa.string(), *[pa.int64()] * len(COUNTS)])

    kind = rows.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"conv_id {kind}, letters string, " + ", ".join(f"{n} long" for n in COUNTS))


def find_repairs(turns: DataFrame) -> DataFrame:
    """The faults of every conversation, with the cost of its cheapest repair and, as `audit`, the edits."""
    found = stored(find_faults(turns), "faults")
    grammar = learn_grammar(stored(found.groupBy("letters").agg(F.count("*").alias("number")), "letters"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cheapest = lru_cache(maxsize=100_000)(grammar.repair)
        for batch in batches:
            cost, audit = zip(*map(cheapest, batch["letters"].to_pylist()), strict=True) if batch.num_rows else ((), ())
            at = batch.schema.get_field_index("letters")
            yield batch.remove_column(at).append_column("cost", pa.array(cost, pa.int64())).append_column(
                "audit", pa.array(audit, pa.string()))

    schema = StructType([f for f in found.schema if f.name != "letters"]).add("cost", "long").add("audit", "string")
    return found.mapInArrow(repair, schema)


def edited(audit: str, turns: Iterator[tuple]) -> Iterator[tuple[str, str]]:
    """Role and text of the turns that the edits leave or insert."""
    state = NOTHING
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        state = KEEP[role[:1]][state] if edit == "K" else DUE[state]
        yield role if edit == "K" else ROLE[state], text


def with_edits(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of each conversation in order, behind a row that holds its edits."""
    rows = with_order(turns).unionByName(repairs.select("conv_id", "audit"), allowMissingColumns=True)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *TURN_ORDER)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns after the repairs that `find_repairs` found for them: conv_id, turn (from 0), role and text."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = Batches(batches, ["role", "text", "audit"])
        rows = ((c, n, *turn) for c, own in source.conversations()
                for n, turn in enumerate(edited(next(own)[2], (t[:2] for t in own))))
        yield from source.tables(rows, ["turn", "role", "text"], [pa.int64(), pa.string(), pa.string()])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return with_edits(turns, repairs).mapInArrow(apply, f"conv_id {kind}, turn long, role string, text string")


def repair_checksums(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """SHA-256 of every repaired conversation, written as lines of `role:text`."""
    def add_up(turns: Iterator[tuple[str, str]]) -> str:
        sum_, between = hashlib.sha256(), ""
        for role, text in turns:
            sum_.update(f"{between}{role}:{text}".encode())
            between = "\n"
        return sum_.hexdigest()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = Batches(batches, ["role", "text", "audit"])
        rows = ((c, add_up(edited(next(own)[2], (t[:2] for t in own)))) for c, own in source.conversations())
        yield from source.tables(rows, ["repaired_sha256"], [pa.string()])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return with_edits(turns, repairs).mapInArrow(apply, f"conv_id {kind}, repaired_sha256 string")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """For each conversation: its faults, the cheapest repair and the repaired turns' checksum.

    `turns` has conv_id (never NULL), turn (its number; NULL comes first), role and text. NULL
    roles and texts count as one space. Columns beyond these are not looked at.
    """
    repairs = stored(find_repairs(turns), "repairs")
    return repairs.join(repair_checksums(turns, repairs), "conv_id")
