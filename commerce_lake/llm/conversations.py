"""Repair the turns of conversations with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of a user's
and an assistant's turn. Rows are kept, given another role, deleted, or preceded by an
inserted turn without text; each edit has a cost, and the cheapest edits win. Among equally
cheap ones, those whose initials come first in the alphabet win (Delete, Insert, Keep,
Rerole).

Rows are ordered by conversation and turn and cut into sections of about equal size, so a
conversation with a large share of all rows lies in many tasks. The search for the cheapest
edits runs from the last row to the first and keeps, per state of the grammar, the cost of
what follows. Only differences between these costs matter. Every section starts from the
costs at the end of a conversation, as if nothing followed. Where the next section gives
other differences, the section runs again, until none changes; as the differences depend on
few rows, this soon ends. Then the edits are read from the first row to the last.

Null turns come first; rows of one turn are ordered by role and text. A null role or text
is read as one space. Conversations without an id are one conversation. Other columns are
ignored. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from commerce_lake.session import materialize

DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
#: Bytes of rows in a section.
SECTION_BYTES = 32 << 20
_WHITE = " \t\n\x0b\f\r"
_NEVER = 1 << 40
#: Per state (start, after system, after user, after assistant): where each initial leads.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The role that a new or changed turn gets in each state.
_WANTED = "uuau"
_ROLES = {"u": "user", "a": "assistant"}
#: What the rows of a conversation cost from its end on, less the least of it.
Costs = tuple[int, int, int, int]


def _inserted(costs: list[int]) -> list[int]:
    """The costs when turns may be inserted first."""
    after_user = min(costs[2], INSERT + costs[3])
    after_assistant = min(costs[3], INSERT + costs[2])
    return [min(costs[0], INSERT + after_user), min(costs[1], INSERT + after_user), after_user, after_assistant]


def _relative(costs: list[int]) -> Costs:
    return tuple(x - min(costs) for x in costs)


END = _relative(_inserted([0, _NEVER, _NEVER, 0]))


@lru_cache(maxsize=100_000)
def step(after: Costs, initial: str, fault: str | None) -> tuple[Costs, tuple[tuple[str, int], ...]]:
    """The costs before a row, from those after it; and per state its edits and the next state."""
    extra = TRUNCATED if fault == "truncated" else 0
    ways = []
    for state in range(4):
        found = [(DELETE + after[state], "D", state)]
        if fault not in ("blank", "duplicate"):
            if initial in _NEXT[state]:
                found.append((extra + after[_NEXT[state][initial]], "K", _NEXT[state][initial]))
            changed = _NEXT[state][_WANTED[state]]
            found.append((extra + REROLE + after[changed], "R", changed))
        ways.append(min(found))
    costs = _inserted([x[0] for x in ways])
    edits = []
    for state in range(4):
        made, at = "", state
        while costs[at] < ways[at][0] or (costs[at] == INSERT + costs[_NEXT[at][_WANTED[at]]] and ways[at][1] > "I"):
            made, at = made + "I", _NEXT[at][_WANTED[at]]
        edits.append((made + ways[at][1], ways[at][2]))
    return _relative(costs), tuple(edits)


def ending(state: int) -> str:
    """The turns to insert after the last row."""
    return {0: "", 1: "II", 2: "I", 3: ""}[state]


def ordered(rows: DataFrame, section_bytes: int = SECTION_BYTES) -> DataFrame:
    """The rows (conv_id, turn, role, text) in sections, each with its first fault and section.

    Faults are ``blank``, ``duplicate`` (role and text seen earlier) and ``truncated``
    (the last character isn't the end of a sentence).
    """
    read = rows.select("conv_id", F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    size = read.agg(F.sum(F.octet_length("text") + 50)).first()[0] or 0
    keyed = read.withColumn("digest", F.unhex(F.md5("text")))
    repeated = keyed.groupBy(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("digest").alias("d")).agg(F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    last = F.substring(F.rtrim(F.col("text"), F.lit(_WHITE)), -1, 1)
    fault = F.when(last == "", "blank").when(F.struct("turn") > F.col("first"), "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    marked = keyed.join(repeated, F.expr("conv_id <=> c and role = r and digest = d"), "left").select("conv_id", "turn", "role", "text", fault.alias("fault"))
    parts = max(size // section_bytes + 1, rows.sparkSession.sparkContext.defaultParallelism)
    # Rows that are equal so far stay together, and those after the first are duplicates.
    dealt = marked.repartitionByRange(parts, "conv_id", "turn", "role").sortWithinPartitions("conv_id", "turn", "role", "text")
    return materialize(dealt.withColumn("section", F.spark_partition_id()))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, object, list[dict]]]:
    """(section, conversation, rows) of each conversation's part of a section."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for (section, conversation), piece in groupby(rows, lambda x: (x["section"], x["conv_id"])):
        found, before = [], None
        for row in piece:
            same = tuple(row.get(x) for x in ("turn", "role", "text"))
            if same == before and row["fault"] != "blank":
                row["fault"] = "duplicate"
            found.append(row)
            before = same
        yield section, conversation, found


def _through(rows: list[dict], after: Costs) -> tuple[Costs, list[tuple[tuple[str, int], ...]]]:
    """The costs before the rows, and the edits of each row by state."""
    edits = []
    for row in reversed(rows):
        after, found = step(after, row["role"][:1], row["fault"])
        edits.append(found)
    return after, edits[::-1]


def _leads(edits: list[tuple[tuple[str, int], ...]]) -> list[int]:
    """The state after the rows for each state before them."""
    states = [0, 1, 2, 3]
    for found in edits:
        states = [found[x][1] for x in states]
    return states


#: What a part of a conversation takes from its neighbours: the costs after it, the state
#: before it, the initial of the row before it, and whether it is the conversation's last.
Joint = tuple[Costs, int, str | None, bool]


def stitched(rows: DataFrame) -> dict[tuple[int, object], Joint]:
    """How the parts of each conversation that lies in several sections fit together.

    There are at most as many such parts as twice the sections.
    """
    held = rows.groupBy("section").agg(F.min(F.struct("conv_id")).alias("first"), F.max(F.struct("conv_id")).alias("last")).collect()
    found: dict[object, set[int]] = {}
    for x in held:
        for conversation in (x["first"][0], x["last"][0]):
            found.setdefault(conversation, set()).add(x["section"])
    parts = [(section, conversation) for conversation, sections in found.items() if len(sections) > 1 for section in sorted(sections)]
    following = {a: b for a, b in zip(parts, parts[1:]) if a[1] == b[1]}
    after, wrong = dict.fromkeys(parts, END), set(parts)
    before: dict[tuple[int, object], Costs] = {}
    leads, initials = {}, {}
    kind = rows.schema["conv_id"].dataType
    schema = pa.schema([("section", pa.int32()), ("conv_id", to_arrow_type(kind)), ("costs", pa.list_(pa.int64())), ("leads", pa.list_(pa.int32())), ("initial", pa.string())])
    while wrong:
        asked = {x: after[x] for x in wrong}

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for section, conversation, piece in _pieces(batches):
                if (section, conversation) in asked:
                    costs, edits = _through(piece, asked[section, conversation])
                    yield pa.RecordBatch.from_pylist([{"section": section, "conv_id": conversation, "costs": list(costs), "leads": _leads(edits), "initial": piece[-1]["role"][:1]}], schema)

        some = rows.filter(F.col("section").isin(sorted({x for x, _ in wrong})))
        for x in some.mapInArrow(run, f"section int, conv_id {kind.simpleString()}, costs array<long>, leads array<int>, initial string").collect():
            part = x["section"], x["conv_id"]
            before[part], leads[part], initials[part] = tuple(x["costs"]), x["leads"], x["initial"]
        wrong = {a for a, b in following.items() if after[a] != before[b]}
        after |= {x: before[following[x]] for x in wrong}
    joints, state, initial = {}, 0, None
    for number, part in enumerate(parts):
        if not number or parts[number - 1][1] != part[1]:
            state, initial = 0, None
        joints[part] = after[part], state, initial, part not in following
        state, initial = leads[part][state], initials[part]
    return joints


_EDITED = "turn long, edit string, role string, text string, fault string, illegal boolean, cost long, section int, place long"


def edited(rows: DataFrame, joints: dict[tuple[int, object], Joint]) -> DataFrame:
    """The edits of ordered rows, one row each, in order: (conv_id, turn, edit, role, text, ...).

    ``role`` and ``text`` are those after the edit, null where the row is deleted. An inserted
    turn has no turn number. ``illegal`` tells whether the given row's role can't follow the
    row before it. ``section`` and ``place`` give the order.
    """
    names = ["conv_id", *(x.split()[0] for x in _EDITED.split(", "))]
    types = [to_arrow_type(rows.schema["conv_id"].dataType), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.bool_(), pa.int64(), pa.int32(), pa.int64()]
    schema = pa.schema(list(zip(names, types)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, place, held = [], 0, 0
        for section, conversation, piece in _pieces(batches):
            after, state, initial, last = joints.get((section, conversation), (END, 0, None, True))
            for row, found in zip(piece, _through(piece, after)[1]):
                letters, target = found[state]
                for letter in letters:
                    role = text = turn = fault = illegal = None
                    if letter == "I":
                        role, text, cost = _ROLES[_WANTED[state]], "", INSERT
                        state = _NEXT[state][_WANTED[state]]
                    else:
                        turn, fault = row["turn"], row["fault"]
                        illegal = initial is not None and initial + row["role"][:1] not in ("su", "ua", "au")
                        initial = row["role"][:1]
                        cost = DELETE if letter == "D" else (letter == "R") * REROLE + (fault == "truncated") * TRUNCATED
                        if letter != "D":
                            role, text = row["role"] if letter == "K" else _ROLES[_WANTED[state]], row["text"]
                    made.append((conversation, turn, letter, role, text, fault, illegal, cost, section, place))
                    place, held = place + 1, held + len(text or "") + 100
                state = target
                if held > 4 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*made), types)], schema=schema)
                    made, held = [], 0
            for _ in ending(state) if last else "":
                made.append((conversation, None, "I", _ROLES[_WANTED[state]], "", None, None, INSERT, section, place))
                state, place = _NEXT[state][_WANTED[state]], place + 1
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*made), types)], schema=schema)

    return rows.mapInArrow(run, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {_EDITED}")


def repair(rows: DataFrame, section_bytes: int = SECTION_BYTES) -> DataFrame:
    """The edits that repair the conversations (conv_id, turn, role, text); see ``edited``."""
    found = ordered(rows, section_bytes)
    return edited(found, stitched(found))


_REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _reported(edits: DataFrame) -> DataFrame:
    """One row per conversation from edits in order; only sums and letters are held."""
    names = ["conv_id", *(x.split()[0] for x in _REPORT.split(", "))]
    schema = pa.schema(list(zip(names, [to_arrow_type(edits.schema["conv_id"].dataType), *[pa.int64()] * 6, pa.string(), pa.string()])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = []
        for conversation, piece in groupby((row for batch in batches for row in batch.to_pylist()), lambda x: x["conv_id"]):
            counts, audit, digest = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0), [], hashlib.sha256()
            low = high = None
            distinct = cost = kept = 0
            for row in piece:
                audit.append(row["edit"])
                cost += row["cost"]
                if row["fault"]:
                    counts[row["fault"]] += 1
                counts["illegal"] += bool(row["illegal"])
                if row["turn"] is not None and row["turn"] != high:
                    low, high, distinct = row["turn"] if low is None else low, row["turn"], distinct + 1
                if row["role"] is not None:
                    digest.update(("\n" if kept else "").encode() + f"{row['role']}:{row['text']}".encode())
                    kept += 1
            gaps = high - low + 1 - distinct if distinct else 0
            made.append({"conv_id": conversation, "gaps": gaps, **counts, "cost": cost, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()})
            if len(made) == 10_000:
                yield pa.RecordBatch.from_pylist(made, schema)
                made = []
        if made:
            yield pa.RecordBatch.from_pylist(made, schema)

    return edits.mapInArrow(run, f"conv_id {edits.schema['conv_id'].dataType.simpleString()}, {_REPORT}")


def report(rows: DataFrame, conversations: DataFrame, section_bytes: int = SECTION_BYTES) -> DataFrame:
    """Per conversation of ``conversations`` (conv_id): its faults, edits and a digest of its repair.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles can't follow each
    other, ``audit`` holds the edits' initials. Conversations without rows have zeros and the
    digest of an empty text. A digest needs its text in order, so the text of a conversation
    that lies in several sections passes through one task, row by row.
    """
    found = ordered(rows, section_bytes)
    joints = stitched(found)
    cut = sorted({x for _, x in joints if x is not None})
    lies_whole = ~F.coalesce(F.col("conv_id").isin(cut), F.lit(any(x is None for _, x in joints)))
    parts = edited(found.filter(~lies_whole), joints).repartition("conv_id").sortWithinPartitions("conv_id", "section", "place")
    reports = _reported(edited(found.filter(lies_whole), {})).unionByName(_reported(parts))
    ids = conversations.select("conv_id").distinct()
    empty = F.lit(hashlib.sha256().hexdigest())
    filled = [F.coalesce(reports[x], F.lit(0)).alias(x) for x in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return ids.join(reports.withColumnRenamed("conv_id", "c"), F.expr("conv_id <=> c"), "left").select("conv_id", *filled, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", empty).alias("repaired_sha256"))
