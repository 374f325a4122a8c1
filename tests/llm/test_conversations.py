import hashlib
import itertools
import random
import re

from pyspark.sql import functions as F

from commerce_lake.llm import conversations

# All conversations here are made up for the tests.
TEXTS = ["Hi.", "Hi. \n", "Why?", "No end", "", " \t", "Go!", "…", None]
ROLES = ["user", "assistant", "system", "user", "assistant", "tool", None]


def brute_force(rows):
    """The report of one conversation, by trying every series of edits."""
    rows = sorted(((turn, role or " ", " " if text is None else text) for turn, role, text in rows), key=lambda x: (x[0] is not None, x))
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
    ways = [(0, "", ())]
    for number in range(len(rows) + 1):
        ways += [(cost + 5, audit + "I", (*kept, (role, ""))) for cost, audit, kept in ways for role in ("user", "assistant")]
        if number == len(rows):
            break
        (_, role, text), fault, found = rows[number], faults[number], []
        for cost, audit, kept in ways:
            found.append((cost + 2, audit + "D", kept))
            if fault not in ("blank", "duplicate"):
                cost += 5 * (fault == "truncated")
                found.append((cost, audit + "K", (*kept, (role, text))))
                found += [(cost + 1, audit + "R", (*kept, (x, text))) for x in ("user", "assistant")]
        ways = found
    cost, audit, kept = min(x for x in ways if re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in x[2])))
    turns = [x[0] for x in rows if x[0] is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in kept).encode()).hexdigest()
    return gaps, *(faults.count(x) for x in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest


def test_reports_equal_trying_every_edit(spark):
    draw = random.Random(3)
    made = {k: [(draw.choice([0, 1, 2, 3, 5, 9, None]), draw.choice(ROLES), draw.choice(TEXTS)) for _ in range(draw.randrange(5))] for k in range(150)}
    made[None] = [(1, "user", "Hi."), (1, "user", "Hi.")]
    schema = "conv_id long, turn long, role string, text string"
    rows = spark.createDataFrame([(k, *x) for k, found in made.items() for x in found], schema).withColumn("section", F.lit("x"))
    ids = spark.createDataFrame([(k,) for k in [*made, 1]], "conv_id long")
    expected = {k: brute_force(x) for k, x in made.items()}
    for size in (conversations.SECTION_BYTES, 200):
        found = conversations.report(rows.repartition(3), ids, size).collect()
        assert len(found) == len(made)
        assert {x.conv_id: tuple(x)[1:] for x in found} == expected


def test_a_conversation_over_many_sections(spark):
    """One conversation holds most rows; cut into many sections it is repaired as when whole."""
    draw = random.Random(8)
    rows = [(7, k // 2 * 3 % 5000, draw.choice(ROLES), f"{draw.randrange(900)}" + draw.choice(".?! ")) for k in range(4000)]
    rows += [(k, 0, "user", "Hi.") for k in range(20)]
    made = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    ids = made.select("conv_id")
    whole, cut = (sorted(map(tuple, conversations.report(made, ids, size).collect())) for size in (1 << 30, 3000))
    assert cut == whole and len(whole) == 20
    joints = conversations.stitched(conversations.ordered(made, 3000))
    assert len(joints) > 20


def test_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello."), (1, 3, "assistant", "Bye."), (2, 0, "user", "Hi.")]
    edits = conversations.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {k: [tuple(x)[2:5] for x in group] for k, group in itertools.groupby(edits.orderBy("conv_id", "section", "place").collect(), lambda x: x.conv_id)}
    assert found[1] == [("K", "system", "Be kind."), ("K", "user", "Hi."), ("D", None, None), ("K", "assistant", "Bye.")]
    assert found[2] == [("D", None, None)]


def test_no_rows(spark):
    rows = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.repair(rows).count() == 0
    assert conversations.report(rows, rows).count() == 0
    alone = conversations.report(rows, spark.range(1).toDF("conv_id")).collect()
    assert [tuple(x) for x in alone] == [(0, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())]
