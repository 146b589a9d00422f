"""Repair of the turn structure of conversations, at the least cost.

A sound conversation is empty or an optional system turn followed by pairs of
a user and an assistant turn. Rows are kept, given another role or deleted,
and empty turns inserted, so that the costs add up to as little as possible.

What a conversation costs depends only on its signature: the role and fault
of each row, in order. The signatures of all conversations form an automaton
that shares their endings: a node stands for one ending, wherever it occurs.
Sorted by their reversed text, signatures that share an ending follow each
other, so each node is made once, from the one behind it, with the cheapest
way to go on from every state of the grammar. Memory is bounded by the longest
signature, and no texts are moved before the edits are known.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from zonelens.plans.catalog import work_dir

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

#: States of the grammar: nothing yet, after a system, user or assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_STATES = range(4)
#: The state that a user or assistant turn leads to; which of the two may follow is given by the state.
_AFTER_TURN = (_USER, _USER, _ASSISTANT, _USER)
_AFTER_ROLE = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT,
               (_ASSISTANT, "u"): _USER}
_LEGAL = {"su", "ua", "au"}
_LONGEST = 2**63 - 1


class Step(NamedTuple):
    """The cheapest way on from a place in a conversation and a state."""

    cost: float
    edit: str  # K, R, D or I; empty at the end
    state: int  # after the edit


Node = tuple[Step, Step, Step, Step]


def _with_inserts(steps: list[Step]) -> Node:
    """Let every state also insert turns first; equal costs go to the first letter."""
    for _ in range(2):  # more than two inserts in a row never pay
        for state in _STATES:
            after = _AFTER_TURN[state]
            steps[state] = min(steps[state], Step(INSERT + steps[after].cost, "I", after), key=lambda s: s[:2])
    return tuple(steps)


_NO_WAY = float("inf")
_END = _with_inserts([Step(0, "", _START), Step(_NO_WAY, "", _SYSTEM), Step(_NO_WAY, "", _USER), Step(0, "", _ASSISTANT)])


def _node(symbol: str, behind: Node) -> Node:
    """The node of a row's symbol before the ending that ``behind`` stands for."""
    steps = []
    role, extra = symbol.lower(), TRUNCATED * symbol.isupper()
    for state in _STATES:
        ways = [Step(DELETE + behind[state].cost, "D", state)]
        if symbol != "x":
            after = _AFTER_TURN[state]
            ways.append(Step(REROLE + extra + behind[after].cost, "R", after))
            kept = _AFTER_ROLE.get((state, role))
            if kept is not None:
                ways.append(Step(extra + behind[kept].cost, "K", kept))
        steps.append(min(ways, key=lambda s: s[:2]))
    return _with_inserts(steps)


def cheapest_edits(reversed_signatures: Iterable[str]) -> Iterator[tuple[int, str]]:
    """Cost and edits of each signature; sorted input shares the most nodes.

    A signature has a letter for each row: the first letter of its role (``o``
    for roles other than system, user and assistant), a capital if its text is
    cut off, and ``x`` for a row that must go. They come last letter first."""
    before, nodes = "", [_END]
    for signature in reversed_signatures:
        shared = 0
        for a, b in zip(before, signature):
            if a != b:
                break
            shared += 1
        del nodes[shared + 1 :]
        for symbol in signature[shared:]:
            nodes.append(_node(symbol, nodes[-1]))
        before = signature
        edits, place, state = [], len(signature), _START
        while nodes[place][state].edit:
            step = nodes[place][state]
            edits.append(step.edit)
            place, state = place - (step.edit != "I"), step.state
        yield int(nodes[-1][_START].cost), "".join(edits)


def _in_order(rows: DataFrame, *first: Column) -> DataFrame:
    """Each conversation in one partition and in order: by turn, then role and text."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, F.asc_nulls_first("turn"), "role", "text_key")


def _keyed(rows: DataFrame) -> DataFrame:
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    return rows.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                       F.unhex(F.md5(text)).alias("text_key"))


def _runs(column: pa.Array) -> list[tuple[object, int, int]]:
    """Value, start and end of each run of equal values, null among them."""
    if not len(column):
        return []
    codes = column.dictionary_encode(null_encoding="encode").indices.to_numpy()
    starts = np.concatenate(([0], np.flatnonzero(np.diff(codes)) + 1)).tolist()
    return [(column[a].as_py(), a, b) for a, b in zip(starts, [*starts[1:], len(column)])]


_NONE = object()  # unlike any conv_id
_FINDINGS = "gaps long, blank long, duplicate long, truncated long, illegal long, signature string"


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults and signature of each conversation, from rows in order."""
    current, symbols, turns = _NONE, [], []  # turns: smallest, largest, how many

    def described() -> tuple:
        kinds = "".join(symbols)
        roles, faults = kinds[::2], kinds[1::2]
        illegal = sum(roles[i : i + 2] not in _LEGAL for i in range(len(roles) - 1))
        gaps = min(turns[1] - turns[0] + 1 - turns[2], _LONGEST) if turns else 0
        signature = "".join("x" if f in "bd" else r.upper() if f == "t" else r for r, f in zip(roles, faults))
        return current, gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, signature

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        names = ["conv_id", *(part.split()[0] for part in _FINDINGS.split(", "))]
        kinds = [ids or pa.null(), *[pa.int64()] * 5, pa.string()]
        columns = zip(*rows) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names=names)

    ids = None
    for batch in batches:
        rows, ids = [], batch.column("conv_id").type
        kinds, numbers = batch.column("kind").to_pylist(), batch.column("turn").to_pylist()
        for conv_id, start, end in _runs(batch.column("conv_id")):
            if current is _NONE or conv_id != current:
                if current is not _NONE:
                    rows.append(described())
                current, symbols, turns = conv_id, [], []
            symbols += kinds[start:end]
            for turn in numbers[start:end]:
                if turn is not None and (not turns or turn != turns[1]):
                    turns = [turns[0], turn, turns[2] + 1] if turns else [turn, turn, 1]
        yield batch_of(rows)
    if current is not _NONE:
        yield batch_of([described()])


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    signatures: list[str] = []

    def remembered() -> Iterator[str]:
        for batch in batches:
            signatures.extend(batch.column(0).to_pylist())
            yield from signatures[-len(batch) :] if len(batch) else []

    costs, audits = [], []
    for cost, audit in cheapest_edits(remembered()):
        costs.append(cost)
        audits.append(audit)
        if len(costs) == len(signatures):
            yield pa.RecordBatch.from_pydict({"reversed": signatures, "cost": costs, "audit": audits})
            signatures.clear()
            costs, audits = [], []


def audit(rows: DataFrame) -> DataFrame:
    """Faults, least cost and edits of every conversation in ``rows``
    (``conv_id``, ``turn``, ``role``, ``text``).

    Rows are taken by turn, nulls first, then by role and text. A row's first
    fault counts: ``blank`` (no visible character), ``duplicate`` (role and
    text seen earlier) or ``truncated`` (not ending in ``.``, ``!`` or ``?``).
    ``gaps`` are missing turn numbers, ``illegal`` the neighbours whose roles
    can't follow each other. ``audit`` has one letter per edit, in order: keep,
    rerole, delete, insert; equal costs go to the first in the alphabet. A null
    role or text counts as empty, a null conv_id as one more conversation; no
    rows give no conversations."""
    spark = rows.sparkSession
    initial = F.substring("role", 1, 1)
    seen = F.row_number().over(W.partitionBy("conv_id", "role", "text_key").orderBy(F.asc_nulls_first("turn"))) > 1
    visible = F.regexp_replace("text", r"[\x20\x09-\x0D]+$", "")
    marked = _keyed(rows).select(
        "conv_id", "turn", "role", "text_key",
        F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"),
        (visible == "").alias("blank"), F.right(visible, F.lit(1)).isin(".", "!", "?").alias("ended"),
    )
    fault = F.when(F.col("blank"), "b").when(seen, "d").when(~F.col("ended"), "t").otherwise("-")
    kinds = marked.select("conv_id", "turn", "role", "text_key", F.concat("initial", fault).alias("kind"))
    id_type = rows.schema["conv_id"].dataType.simpleString()
    path = work_dir(spark, "conversations")
    _in_order(kinds).select("conv_id", "turn", "kind").mapInArrow(
        _describe, f"conv_id {id_type}, {_FINDINGS}"
    ).write.parquet(f"{path}/signatures")
    described = spark.read.parquet(f"{path}/signatures")
    endings = described.select(F.reverse("signature").alias("reversed")).distinct()
    solved = endings.repartitionByRange("reversed").sortWithinPartitions("reversed").mapInArrow(
        _solve, "reversed string, cost long, audit string"
    )
    described.join(solved, F.reverse("signature") == F.col("reversed")).drop("reversed", "signature").write.parquet(
        f"{path}/audits"
    )
    return spark.read.parquet(f"{path}/audits")


def repair(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, place, edit, role, text`` for each turn.

    ``audits`` is what ``audit`` gives for the same rows. Deleted rows are
    missing; inserted turns have an empty text. A conversation's turns stand
    together and in order within a partition; its rows pass through one task
    one after the other and are never held together."""
    id_type = rows.schema["conv_id"].dataType.simpleString()
    plans = audits.select(
        "conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"),
        F.lit(None).cast("binary").alias("text_key"), "audit",
    )
    parts = _keyed(rows).withColumn("audit", F.lit(None).cast("string")).unionByName(plans)
    ordered = _in_order(parts, F.col("audit").isNull()).select("conv_id", "role", "text", "audit")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, at, place, before = "", 0, 0, ""
        for batch in batches:
            turns = []
            columns = [batch.column(name).to_pylist() for name in ("role", "text", "audit")]
            for row, (role, text, plan) in enumerate(zip(*columns)):
                if plan is not None:
                    edits, at, place, before = plan, 0, 0, ""
                else:
                    edit = edits[at]
                    at += 1
                    if edit != "D":
                        role = role if edit == "K" else "assistant" if before == "u" else "user"
                        turns.append((row, place, edit, role, text))
                        place, before = place + 1, role[:1]
                while edits[at : at + 1] == "I":
                    role = "assistant" if before == "u" else "user"
                    turns.append((row, place, "I", role, ""))
                    at, place, before = at + 1, place + 1, role[:1]
            owners, *rest = zip(*turns) if turns else [()] * 5
            kinds = [pa.int64(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id").take(pa.array(owners, pa.int64())), *map(pa.array, rest, kinds)],
                names=["conv_id", "place", "edit", "role", "text"],
            )

    return ordered.mapInArrow(apply, f"conv_id {id_type}, place long, edit string, role string, text string")


def digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's ``role:text`` lines, from what ``repair`` returns."""
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running, ids = _NONE, None, None
        for batch in batches:
            done, ids = [], batch.column("conv_id").type
            roles, texts = batch.column("role").to_pylist(), batch.column("text").to_pylist()
            places = batch.column("place").to_pylist()
            for row, conv_id in enumerate(batch.column("conv_id").to_pylist()):
                if places[row] == 0:
                    if running:
                        done.append((current, running.hexdigest()))
                    current, running = conv_id, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(f"{roles[row]}:{texts[row]}".encode())
            yield _hashes(done, ids)
        if running:
            yield _hashes([(current, running.hexdigest())], ids)

    return repaired.select("conv_id", "place", "role", "text").mapInArrow(digest, f"conv_id {kind}, sha256 string")


def _hashes(done: list[tuple], ids: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([i for i, _ in done], ids), pa.array([h for _, h in done], pa.string())], names=["conv_id", "sha256"]
    )


def repair_report(rows: DataFrame) -> DataFrame:
    """``audit``'s columns with ``repaired_sha256``, the hash of each repaired conversation."""
    audits = audit(rows)
    hashes = digests(repair(rows, audits)).withColumnRenamed("conv_id", "repaired_id")
    nothing = hashlib.sha256().hexdigest()
    return audits.join(hashes, F.col("conv_id").eqNullSafe(F.col("repaired_id")), "left").select(
        *audits.columns, F.coalesce("sha256", F.lit(nothing)).alias("repaired_sha256")
    )
