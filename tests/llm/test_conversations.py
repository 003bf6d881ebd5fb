"""Conversation repair against a search over all edits.  The damaged chat turns are made up for these tests."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import pytest

from canvasflow.llm.conversations import Repair, repair_report, repair_turns

SCHEMA = "conv_id long, turn long, role string, text string, source string"
NAMES = {"u": "user", "a": "assistant"}


def _faults(rows):
    """Whether each turn must go, and whether it is cut short."""
    seen, found = set(), []
    for _, role, text in rows:
        said = text.strip(" \t\n\x0b\x0c\r")
        repeated = (role, text) in seen
        seen.add((role, text))
        found.append(("blank" if not said else "duplicate" if repeated else "truncated" if said[-1] not in ".!?" else "")
                     )
    return found


def _cheapest(rows):
    """(cost, edits, repaired lines), by trying every edit at every turn."""
    faults = _faults(rows)

    @lru_cache(None)
    def rest(i, last, inserted):
        options = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        speaker = "a" if last == "u" else "u"
        if inserted < 2:
            cost, edits, lines = rest(i, speaker, inserted + 1)
            options.append((cost + 5, "I" + edits, (NAMES[speaker] + ":", *lines)))
        if i < len(rows):
            _, role, text = rows[i]
            cost, edits, lines = rest(i + 1, last, 0)
            options.append((cost + 2, "D" + edits, lines))
            if faults[i] in ("", "truncated"):
                extra = 5 * (faults[i] == "truncated")
                cost, edits, lines = rest(i + 1, speaker, 0)
                options.append((cost + 1 + extra, "R" + edits, (f"{NAMES[speaker]}:{text}", *lines)))
                if role[:1] == speaker or role[:1] == "s" and last == "":
                    cost, edits, lines = rest(i + 1, role[:1], 0)
                    options.append((cost + extra, "K" + edits, (f"{role}:{text}", *lines)))
        return min(options, default=(10 ** 9, "", ()))

    return rest(0, "", 0)


def _conversations():
    rng = random.Random(4)
    texts = ["", " \n", "Yes.", "No!", "Really?", "cut off", "Well.\n", "é."]
    rows = []
    for conv_id in range(400):
        speakers = ["user", "assistant"] * 5
        if rng.random() < 0.3:
            speakers.insert(0, "system")
        for turn, role in enumerate(speakers[:rng.randint(1, 11)]):
            if rng.random() < 0.4:
                role = rng.choice(["user", "assistant", "system", "tool", None])
            text = rng.choice([*texts, None]) if rng.random() < 0.4 else f"Number {turn}."
            if rng.random() < 0.9:
                rows += [(conv_id, None if rng.random() < 0.03 else turn, role, text, "x")] * rng.choice([1, 1, 1, 2])
    return rows + [(None, 1, "user", "A.", "x"), (None, 2, "assistant", "B.", "x")]


def _by_conversation(rows):
    found = {}
    for conv_id, turn, role, text, _ in rows:
        found.setdefault(conv_id, []).append((turn, role or " ", " " if text is None else text))
    return {c: sorted(r, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2].encode())) for c, r in found.items()}


def test_repairs_are_the_cheapest(spark):
    rows = _conversations()
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    report = {r.conv_id: r for r in repair_report(table).collect()}
    steps = {}
    for s in repair_turns(table).collect():
        steps.setdefault(s.conv_id, []).append(s)
    expected = _by_conversation(rows)
    assert report.keys() == expected.keys() == steps.keys()
    for conv_id, turns in expected.items():
        cost, edits, lines = _cheapest(turns)
        r = report[conv_id]
        assert (r.cost, r.audit) == (cost, edits)
        assert r.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        faults = _faults(turns)
        assert [r.blank, r.duplicate, r.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        numbers = {t for t, *_ in turns if t is not None}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        ordered = sorted(steps[conv_id], key=lambda s: s.step)
        assert "".join(s.edit for s in ordered) == edits
        assert [f"{s.role}:{s.text}" for s in ordered if s.edit != "D"] == list(lines)


def test_settled_edits_leave_memory():
    repair, held = Repair(), 0
    for turn in range(20_000):
        role = ("user", "assistant")[turn % 2] if turn % 50 else "system"
        held += 1 - len(list(repair.add(turn, role, "Text.", turn % 77 == 0, False)))
        assert held < 20
    assert len(list(repair.finish())) <= 21


@pytest.mark.parametrize("count", [0, 1])
def test_without_turns(spark, count):
    table = spark.createDataFrame([(1, None, None, None, None)] * count, SCHEMA)
    rows = repair_report(table).collect()
    assert [(r.conv_id, r.gaps, r.blank, r.cost, r.audit) for r in rows] == [(1, 0, 1, 2, "D")] * count
