"""Repair of conversations against a search over all edits."""

import hashlib
import heapq
import random
import re

import pytest

from zonelens.llm.conversations import audit, cheapest_edits, repair, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def searched(rows):
    """Least cost, edits and repaired turns, by trying edits in order of cost and letters."""
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, at, last, turns = heapq.heappop(heap)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        if at == len(rows) and last in ("", "a"):
            return cost, edits, turns
        role = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 2, edits + "I", at, role[0], (*turns, f"{role}:")))
        if at < len(rows):
            fault, own, text = rows[at]
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, last, turns))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                heapq.heappush(heap, (cost + 2 + extra, edits + "R", at + 1, role[0], (*turns, f"{role}:{text}")))
                if own[:1] == role[0] or (own[:1], last) == ("s", ""):
                    heapq.heappush(heap, (cost + extra, edits + "K", at + 1, own[:1], (*turns, f"{own}:{text}")))
    raise AssertionError


def expected(rows):
    """The report of one conversation's (turn, role, text) rows."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1],
                                                                             hashlib.md5(r[2].encode()).digest()))
    faults, seen = [], set()
    for _, role, text in rows:
        shown = re.sub(r"[\x20\x09-\x0D]+$", "", text)
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen
                      else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    cost, edits, repaired = searched([(f, r, x) for f, (_, r, x) in zip(faults, rows)])
    return (gaps, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, edits,
            hashlib.sha256("\n".join(repaired).encode()).hexdigest())


def made_up_conversations(seed, count):
    """Made-up turns with missing, repeated, blank and cut-off ones."""
    r = random.Random(seed)
    for conv_id in range(count):
        for turn in range(r.randrange(1, 9)):
            role = r.choice(["system", "user", "assistant", "user", "assistant", "tool", None])
            text = r.choice(["Fine.", "What now?", "cut off", "", " \n", None, f"Number {r.random()}!", "Ends. \t"])
            yield conv_id, r.choice([turn, turn, turn, None, turn + 3]), role, text


def test_report_matches_search(spark):
    rows = list(made_up_conversations(5, 150))
    rows += [(None, 1, "user", "No id."), (None, 2, "assistant", "No id either."), (900, 5, "user", "long " * 50_000)]
    rows += [(901, t, "user" if t % 2 else "assistant", f"Turn {t}.") for t in range(1, 3_000)]
    found = repair_report(spark.createDataFrame([(*row, "x") for row in rows], SCHEMA).repartition(7)).collect()
    by_id = {}
    for conv_id, *row in rows:
        by_id.setdefault(conv_id, []).append(tuple(row))
    assert {tuple(r)[0]: tuple(r)[1:] for r in found} == {i: expected(own) for i, own in by_id.items()}
    assert len(found) == len(by_id)


def test_repaired_turns(spark):
    rows = [(1, 0, "user", "Hello."), (1, 1, "user", "Still there?"), (1, 2, "assistant", "Yes."), (2, 0, "system", "Be kind.")]
    table = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    turns = repair(table, audit(table)).orderBy("conv_id", "place").collect()
    assert [(r.conv_id, r.edit, r.role, r.text) for r in turns] == [
        (1, "K", "user", "Hello."), (1, "I", "assistant", ""), (1, "K", "user", "Still there?"), (1, "K", "assistant", "Yes.")]


def test_no_conversations(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("shuffled", [False, True])
def test_shared_endings_change_nothing(shuffled):
    r = random.Random(2)
    signatures = ["".join(r.choices("suaoSUAOx", k=r.randrange(9))) for _ in range(400)]
    if not shuffled:
        signatures.sort()
    assert list(cheapest_edits(signatures)) == [next(cheapest_edits([s])) for s in signatures]
