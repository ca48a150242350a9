"""Conversation repair against an exhaustive search over edits; all turns are made up for the test."""

import random
import re
from functools import lru_cache

import pytest

from catlogit.llm.conversation_repair import repair_conversations

SOUND = re.compile("(s?(ua)+)?")


def _faults(turns):
    found, seen = [], set()
    for role, text in turns:
        end = text.strip(" \t\n\v\f\r")[-1:]
        found.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
    return found


def _cheapest(turns):
    """Least (cost, audit) with the initials it leaves, trying every edit at every place."""
    faults = _faults(turns)

    @lru_cache(None)
    def best(i, initials, inserted):
        options = [(0, "", "")] if i == len(turns) and SOUND.fullmatch(initials) else []
        found = [] if i == len(turns) else [("D", 3, "", 0)]
        if i < len(turns) and faults[i] not in ("blank", "duplicate"):
            cut = int(faults[i] == "truncated")
            found += [("K", cut, turns[i][0][:1], 0)] * (turns[i][0] != "") + [("R", 2 + cut, c, 0) for c in "ua"]
        if inserted < 2:
            found += [("I", 2, c, inserted + 1) for c in "ua"]
        for edit, cost, new, again in found:
            whole = initials + new
            if SOUND.fullmatch(whole) or SOUND.fullmatch(whole + "a") or whole == "s":
                # Only the last turn decides what may follow.
                rest = best(i + (edit != "I"), {"": "", "s": "s", "u": "u", "a": "ua"}[whole[-1:]], again)
                if rest:
                    options.append((cost + rest[0], edit + rest[1], new + rest[2]))
        return min(options) if options else None

    return best(0, "", 0)


def _check(row, turns):
    """``turns`` are (turn, role, text) in order."""
    spoken = [(r, t) for _, r, t in turns]
    faults = _faults(spoken)
    numbers = {n for n, _, _ in turns if n is not None}
    initials = [r[:1] for r, _ in spoken]
    assert (row.blank, row.duplicate, row.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
    assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
    assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit, left = _cheapest(spoken)
    assert (row.cost, row.audit, "".join(t.role[:1] for t in row.repaired)) == (cost, audit, left)
    kept = iter(spoken)
    expected = [("", "") if edit == "I" else next(kept) for edit in audit]
    assert [t.text for t in row.repaired] == [text for edit, (_, text) in zip(audit, expected) if edit != "D"]


def _conversation(seed, length):
    draw = random.Random(seed)
    turns, number = [], draw.choice([0, 5])
    for _ in range(length):
        number += draw.choice([1, 1, 1, 2])
        role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", ""])
        turns.append((number, role, draw.choice(["", " \n", f"Say {number}.", f"Why {number}? ", f"Cut {number}", "Again!"])))
    return turns


@pytest.mark.parametrize("chunk_turns", [4096, 3])
def test_repairs_equal_an_exhaustive_search(spark, chunk_turns):
    talks = {i: _conversation(i, 1 + i % 9) for i in range(60)} | {60: _conversation(60, 120)}
    talks[61] = [(None, "user", "Hello."), (None, "user", "What?"), (3, "assistant", "This.")]
    talks[62] = [(None, "system", "Be kind.")]
    rows = [(i, n, r, t, "x") for i, talk in talks.items() for n, r, t in talk]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, Audit string").repartition(4)
    found = {r.conv_id: r for r in repair_conversations(table, chunk_turns).collect()}
    assert found.keys() == talks.keys()
    for i, talk in talks.items():
        if i != 61:
            _check(found[i], talk)
    assert (found[61].gaps, found[61].illegal, found[61].cost) == (0, 1, 2)


def test_nulls_repeated_rows_and_no_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (2, 0, None, None), (3, None, "user", None)]
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, schema)).collect()}
    assert (found[1].duplicate, found[1].audit, found[1].cost) == (1, "KDK", 3)
    assert (found[2].blank, found[2].audit, found[2].repaired) == (1, "D", [])
    assert (found[3].gaps, found[3].audit) == (0, "D")
    assert repair_conversations(spark.createDataFrame([], schema)).count() == 0
