"""Repairing the turns of conversations at least cost, by a Viterbi search over the speakers.

A sound conversation is empty, or an optional system turn followed by turns of user
and assistant in alternation.  A damaged one is brought into that form by keeping,
re-assigning, deleting and inserting turns; blank and repeated turns must go, and a
truncated turn costs extra to keep.  Among equally cheap repairs the one whose edits
(``D``, ``I``, ``K``, ``R``) come first in alphabetical order is taken.

The search keeps one survivor for each state of the speakers.  Their edits form a
tree of back pointers with reference counts.  As soon as all survivors descend from
one node, the edits up to there are final and leave memory.  Until then ties are
decided by the complete unresolved edits: the survivors' alphabetical order is carried
from turn to turn, as two of them never agree on all edits.

A conversation's turns are read in order by one task, which holds only the unresolved
ones, however long the conversation is.  A null role or text counts as one blank, null
turns come first, and turns with equal numbers are ordered by role and text.  Rows
with a null conversation id form one conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, product

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

_BLANKS = " \t\n\x0b\x0c\r"
#: What has been said so far, and the speaker that a state lets follow.
_EMPTY, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = ({"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _ASSISTANT}, {"u": _USER})
_SPEAKER = ("user", "user", "assistant", "user")
_AFTER = (_USER, _USER, _ASSISTANT, _USER)
#: Cost and edits that end a conversation in each state.
_ENDINGS = ((0, ""), (2 * INSERT, "II"), (INSERT, "I"), (0, ""))
#: _EXCESS[a][b]: what it costs at most to go on from state a in place of b.  A survivor beyond that is beaten.
_EXCESS = ((0, 0, INSERT, 0), (2 * INSERT, 0, INSERT, 2 * INSERT),
           (DELETE + INSERT, INSERT, 0, INSERT), (DELETE, 0, INSERT, 0))


def _moves(initial: str, truncated: bool, must_go: bool) -> list[list[tuple[int, int, str]]]:
    """For each state, (next state, cost, edits) of one turn, with the turns inserted before it."""
    moves = []
    for state in range(4):
        best: dict[int, tuple[int, str]] = {}
        for inserted in range(3):
            options = [(state, DELETE, "D")]
            if not must_go:
                extra = TRUNCATED * truncated
                options.append((_AFTER[state], REROLE + extra, "R"))
                if initial in _NEXT[state]:
                    options.append((_NEXT[state][initial], extra, "K"))
            for after, cost, edit in options:
                option = cost + inserted * INSERT, "I" * inserted + edit
                best[after] = min(best.get(after, option), option)
            state = _AFTER[state]
        moves.append([(after, *option) for after, option in best.items()])
    return moves


_MOVES = {key: _moves(*key) for key in product("sua ", (False, True), (False, True))}


class _Node:
    """Edits of one turn in the tree of back pointers."""

    __slots__ = ("parent", "edits", "state", "row", "heirs")

    def __init__(self, parent: _Node | None, edits: str, state: int, row: tuple | None) -> None:
        self.parent, self.edits, self.state, self.row, self.heirs = parent, edits, state, row, []


class Repair:
    """The search over one conversation; ``add`` and ``finish`` yield (edit, turn, role, text) once they are final."""

    def __init__(self) -> None:
        self.root = _Node(None, "", _EMPTY, None)
        #: (cost, state, node) in alphabetical order of all edits so far.
        self.survivors = [(0, _EMPTY, self.root)]
        self.cost = 0

    def add(self, turn: int | None, role: str, text: str, must_go: bool, truncated: bool) -> Iterator[tuple]:
        initial = role[:1]
        moves = _MOVES[initial if initial and initial in "sua" else " ", truncated, must_go]
        best: dict[int, tuple] = {}
        for place, (cost, state, node) in enumerate(self.survivors):
            for after, more, edits in moves[state]:
                option = cost + more, place, edits, node
                if after not in best or option[:3] < best[after][:3]:
                    best[after] = option
        kept = [(place, edits, cost, after, node) for after, (cost, place, edits, node) in best.items()
                if all(cost <= other[0] + _EXCESS[state][after] for state, other in best.items())]
        kept.sort(key=lambda k: k[:2])
        old, self.survivors = self.survivors, []
        for _, edits, cost, after, node in kept:
            new = _Node(node, edits, after, (turn, role, text))
            node.heirs.append(new)
            self.survivors.append((cost, after, new))
        for _, _, node in old:
            self._release(node)
        return self._settled()

    def _release(self, node: _Node) -> None:
        """Drops a branch that no survivor descends from."""
        while not node.heirs and node.parent is not None:
            node.parent.heirs.remove(node)
            node = node.parent

    def _settled(self) -> Iterator[tuple]:
        while len(self.root.heirs) == 1:
            before, self.root = self.root.state, self.root.heirs[0]
            self.root.parent = None
            yield from _edits(before, self.root.edits, self.root.row)

    def finish(self) -> Iterator[tuple]:
        endings = [(cost + _ENDINGS[state][0], place, _ENDINGS[state][1], node)
                   for place, (cost, state, node) in enumerate(self.survivors)]
        self.cost, _, edits, node = min(endings, key=lambda e: e[:3])
        path = [_Node(node, edits, node.state, None)]
        while node is not self.root:
            path.append(node)
            node = node.parent
        before = self.root.state
        for node in reversed(path):
            yield from _edits(before, node.edits, node.row)
            before = node.state


def _edits(state: int, edits: str, row: tuple | None) -> Iterator[tuple]:
    for edit in edits:
        if edit == "I":
            yield edit, None, _SPEAKER[state], ""
            state = _AFTER[state]
        else:
            turn, role, text = row
            yield edit, turn, _SPEAKER[state] if edit == "R" else role, text


class Conversation:
    """Reads the turns of one conversation in order; counts its faults while repairing it."""

    def __init__(self, conv_id: object) -> None:
        self.conv_id, self.repair = conv_id, Repair()
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.first = self.last = self.speaker = None
        self.turns = 0

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> Iterator[tuple]:
        said = text.rstrip(_BLANKS)
        blank, truncated = not said, bool(said) and not repeated and said[-1] not in ".!?"
        self.blank += blank
        self.duplicate += repeated and not blank
        self.truncated += truncated
        initial = role[:1]
        if self.speaker is not None and self.speaker + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.speaker = initial
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1
        return self.repair.add(turn, role, text, blank or repeated, truncated)

    @property
    def gaps(self) -> int:
        return 0 if self.last is None else self.last - self.first + 1 - self.turns


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Conversation, tuple | None]]:
    """(conversation, edit) for every final edit, and (conversation, None) at its end."""
    current = None
    for batch in batches:
        for conv_id, turn, role, text, repeated in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    yield from _end(current)
                current = Conversation(conv_id)
            for edit in current.add(turn, role, text, repeated):
                yield current, edit
    if current is not None:
        yield from _end(current)


def _end(conversation: Conversation) -> Iterator[tuple[Conversation, tuple | None]]:
    for edit in conversation.repair.finish():
        yield conversation, edit
    yield conversation, None


def _in_order(rows: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns in order with whether role and text came before; one shuffle brings each conversation together."""
    blank = F.lit(" ")
    turns = rows.select(F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"),
                        F.coalesce(F.col(role), blank).alias("role"), F.coalesce(F.col(text), blank).alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    return (turns.repartition("conv_id").withColumn("repeated", F.row_number().over(same) > 1)
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "repeated"))


def _opened(batches: Iterator[pa.RecordBatch]) -> tuple[pa.DataType, Iterator[pa.RecordBatch]]:
    """The type of the conversation ids, and the batches."""
    first = next(batches, None)
    return (pa.null(), iter(())) if first is None else (first.column(0).type, chain([first], batches))


def _batched(rows: Iterator[tuple], types: list[pa.DataType], names: list[str]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)

    for row in rows:
        held.append(row)
        if len(held) == 5000:
            yield batch()
            held = []
    if held:
        yield batch()


def repair_turns(rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """Every edit of every conversation: (conv_id, step, edit, turn, role, text).

    The repaired conversation is its steps in order without the deleted turns (``D``).
    """
    ordered = _in_order(rows, conv_id, turn, role, text)

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_type, batches = _opened(batches)

        def steps() -> Iterator[tuple]:
            step = 0
            for conversation, edit in _repaired(batches):
                if edit is None:
                    step = 0
                else:
                    yield conversation.conv_id, step, *edit
                    step += 1

        types = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string()]
        return _batched(steps(), types, ["conv_id", "step", "edit", "turn", "role", "text"])

    kind = ordered.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(edits, f"conv_id {kind}, step long, edit string, turn long, role string, text string")


def repair_report(rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text") -> DataFrame:
    """One row for each conversation: its faults, the cost and edits of its repair, and a digest of the result.

    ``gaps`` counts missing turn numbers, ``illegal`` adjacent turns whose speakers may not follow each
    other; a turn counts as blank, repeated or truncated, whichever comes first.  The digest is the
    SHA-256 of the repaired ``role:text`` lines.
    """
    ordered = _in_order(rows, conv_id, turn, role, text)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_type, batches = _opened(batches)

        def conversations() -> Iterator[tuple]:
            audit, digest, line_end = [], hashlib.sha256(), ""
            for c, edit in _repaired(batches):
                if edit is None:
                    yield (c.conv_id, c.gaps, c.blank, c.duplicate, c.truncated, c.illegal, c.repair.cost,
                           "".join(audit), digest.hexdigest())
                    audit, digest, line_end = [], hashlib.sha256(), ""
                    continue
                audit.append(edit[0])
                if edit[0] != "D":
                    digest.update(f"{line_end}{edit[2]}:{edit[3]}".encode("utf-8", "replace"))
                    line_end = "\n"

        return _batched(conversations(), [id_type, *[pa.int64()] * 6, pa.string(), pa.string()], names)

    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    names = ["conv_id", *counts, "audit", "repaired_sha256"]
    kind = ordered.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(
        report, f"conv_id {kind}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string")

