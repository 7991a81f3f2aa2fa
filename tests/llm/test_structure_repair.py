"""Repair of conversations against trying all edits."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256
from heapq import heappop, heappush

import pytest

from reelroute.llm import structure_repair

SPACES = " \t\n\r\v\f"
SOUND, BEGUN = re.compile(r"(s?(ua)+)?"), re.compile(r"s?(ua)*u?")


def _faults(rows: list[tuple[str, str]]) -> list[str]:
    seen, found = set(), []
    for role, text in rows:
        last = text.rstrip(SPACES)[-1:]
        found.append("blank" if not last else "duplicate" if (role, text) in seen else "" if last in ".!?" else "truncated")
        seen.add((role, text))
    return found


def _cheapest(rows: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Cost, audit and told turns of the first of the cheapest repairs: edits are tried in the order of cost and letters."""
    faults, tried = _faults(rows), set()
    waiting: list[tuple[int, str, int, list[str]]] = [(0, "", 0, [])]
    while True:
        cost, audit, at, told = heappop(waiting)
        initials = "".join(turn[:1] for turn in told)
        if at == len(rows) and SOUND.fullmatch(initials):
            return cost, audit, told
        if (at, initials[-1:]) in tried or not BEGUN.fullmatch(initials):
            continue
        tried.add((at, initials[-1:]))
        for role in ("user", "assistant"):
            heappush(waiting, (cost + 3, audit + "I", at, [*told, f"{role}:"]))
        if at < len(rows):
            role, text = rows[at]
            heappush(waiting, (cost + 4, audit + "D", at + 1, told))
            if faults[at] not in ("blank", "duplicate"):
                more = 3 if faults[at] else 0
                heappush(waiting, (cost + more, audit + "K", at + 1, [*told, f"{role}:{text}"]))
                for other in ("user", "assistant"):
                    heappush(waiting, (cost + 3 + more, audit + "R", at + 1, [*told, f"{other}:{text}"]))


def _report(rows: list[tuple[int | None, str, str]]) -> tuple:
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    told = [row[1:] for row in rows]
    turns = {turn for turn, *_ in rows} - {None}
    faults, roles = _faults(told), [role[:1] for role, _ in told]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    cost, audit, repaired = _cheapest(told)
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, sha256("\n".join(repaired).encode()).hexdigest()


TEXTS = ["Yes.", "No!", "Well", " ", "", "Why?\n", "ok \t"]


def _conversations(seed: int, n: int, longest: int) -> dict[int | None, list]:
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 3 + ["system", "tool", " "]
    return {
        conv or None: [
            (rng.choice([None, *range(8)]), rng.choice(roles), rng.choice(TEXTS[:3] if conv % 2 else TEXTS)) for _ in range(rng.randint(1, longest))
        ]
        for conv in range(n)
    }


@pytest.mark.parametrize("chunk_bits", [0, 1, 14])
def test_repairs_equal_those_found_by_trying_all(spark, chunk_bits):
    told = _conversations(chunk_bits, 60, 5)
    rows = [(conv, *turn, "x") for conv, own in told.items() for turn in own]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(3)
    got = {row[0]: tuple(row)[1:] for row in structure_repair.repair_report(table, chunk_bits).collect()}
    assert got == {conv: _report(own) for conv, own in told.items()}


def test_chunks_give_what_one_search_gives():
    rng = random.Random(7)
    for _ in range(300):
        marks = bytes(rng.choice([4, 8, 12, 8, 12, 8, 12, 1, 11, 15, 0]) for _ in range(rng.randint(1, 60)))
        cut = rng.randint(0, len(marks))
        behind = structure_repair.search(marks[cut:], structure_repair.END)
        least = min(behind)
        shape = tuple(cost - least for cost in behind)
        guess = structure_repair.search(marks[:cut], structure_repair.END)
        mended = structure_repair.search_again(marks[:cut], structure_repair.END, guess, shape)
        assert tuple(cost + least for cost in mended) == structure_repair.search(marks, structure_repair.END)


def test_repaired_turns_are_sound(spark):
    told = _conversations(3, 40, 30)
    rows = [(conv, *turn) for conv, own in told.items() for turn in own]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    roles = defaultdict(str)
    for row in sorted(structure_repair.repaired_turns(table, 2).collect(), key=lambda row: (row.place, row.nth)):
        roles[row.conv_id] += row.role[0]
    assert all(SOUND.fullmatch(own) for own in roles.values())


def test_nulls_and_no_turns(spark):
    table = spark.createDataFrame([(1, None, None, None), (2, 5, "user", "Hi."), (2, None, "assistant", None)], "conv_id long, turn long, role string, text string")
    got = {row.conv_id: row for row in structure_repair.repair_report(table).collect()}
    assert (got[1].gaps, got[1].blank, got[1].audit) == (0, 1, "D")
    assert (got[2].blank, got[2].illegal, got[2].audit, got[2].cost) == (1, 0, "DKI", 7)
    assert structure_repair.repair_report(table.limit(0)).count() == 0
