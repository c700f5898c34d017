"""Conversation repair against a search through all repairs; the turns are made up for the test."""

import hashlib
import itertools
import random
import re

import pytest

from tessera.llm import conversations as talk
from tessera.llm.queries import conversation_repairs

SCHEMA = "conv_id bigint, turn bigint, role string, text string, cost string"


def faults(rows):
    """The first fault of each (role, text) row."""
    out = []
    for i, (role, text) in enumerate(rows):
        words = text.strip("\x20\x09\x0a\x0b\x0c\x0d")
        out.append("blank" if not words else "duplicate" if (role, text) in rows[:i] else "truncated" if words[-1] not in ".!?" else "")
    return out


def plain(rows):
    """(cost, audit, repaired rows) of the cheapest repair, by widening all partial repairs row by row."""
    def added(ways):
        best = {}
        for cost, audit, said in ways:
            for n in range(4):
                for roles in itertools.product(("user", "assistant"), repeat=n):
                    key = "".join(r[:1] or "-" for r in [*(r for r, _ in said), *roles])
                    if re.fullmatch("s?(ua)*u?", key):
                        new = cost + 2 * n, audit + "I" * n, [*said, *((r, "") for r in roles)]
                        best.setdefault((len(key), key[:1] == "s"), []).append(new)
        return [w for ws in best.values() for w in sorted(ws, key=lambda w: w[:2])[:1]]

    ways = added([(0, "", [])])
    for (role, text), fault in zip(rows, faults(rows)):
        new = [(c + 3, a + "D", s) for c, a, s in ways]
        if fault in ("", "truncated"):
            paid = fault == "truncated"
            new += [(c + paid, a + "K", [*s, (role, text)]) for c, a, s in ways]
            new += [(c + paid + 2, a + "R", [*s, (r, text)]) for c, a, s in ways for r in ("user", "assistant")]
        ways = added(new)
    return min((w for w in ways if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in w[2]))), key=lambda w: w[:2])


def random_rows(rng, n):
    return [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", " "]),
             rng.choice(["", " \n", "Same.", "cut off", *(f"Text {i}!" for i in range(9))])) for _ in range(n)]


@pytest.mark.parametrize("block", [2, 1024])
def test_equals_search_through_all_repairs(spark, block):
    rng = random.Random(7)
    given = {i: random_rows(rng, rng.randrange(1, 9)) for i in range(150)}
    table = spark.createDataFrame([(i, t, r, x, None) for i, rows in given.items() for t, (r, x) in enumerate(rows)], SCHEMA)
    plans = talk.plan_repairs(table, block=block).collect()
    assert len(plans) == len(given)
    for p in plans:
        cost, audit, _ = plain(given[p.conv_id])
        found = faults(given[p.conv_id])
        assert (p.cost, p.audit, p.gaps) == (cost, audit, 0), given[p.conv_id]
        assert [p.blank, p.duplicate, p.truncated] == [found.count(x) for x in ("blank", "duplicate", "truncated")]
        roles = [r[:1] for r, _ in given[p.conv_id]]
        assert p.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


def test_repaired_turns_and_checksums(spark):
    rng = random.Random(8)
    given = {i: random_rows(rng, 6) for i in range(60)}
    table = spark.createDataFrame([(i, t, r, x, None) for i, rows in given.items() for t, (r, x) in enumerate(rows)], SCHEMA)
    ids = spark.range(61).withColumnRenamed("id", "conv_id")
    got = {r.conv_id: r for r in conversation_repairs(table, ids).collect()}
    for i, rows in given.items():
        said = "\n".join(f"{r}:{x}" for r, x in plain(rows)[2])
        assert got[i].repaired_sha256 == hashlib.sha256(said.encode()).hexdigest(), rows
    assert tuple(got[60]) == (60, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_nulls_repeats_and_gaps(spark):
    rows = [(1, None, None, None, "x"), (1, 9, "assistant", "B.", "x"), (1, 5, "user", "A.", None), (1, 5, "user", "A.", None),
            (None, 2, "user", "A.", None), (None, 3, "assistant", "B", None), (2, None, "user", None, None)]
    got = {r.conv_id: tuple(r)[1:] for r in talk.plan_repairs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[1] == (3, 1, 1, 0, 2, 6, "DKDK")
    assert got[None] == (0, 0, 0, 1, 0, 1, "KK")
    assert got[2] == (0, 1, 0, 0, 0, 3, "D")


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    plans = talk.plan_repairs(empty)
    assert plans.count() == 0 and talk.repair_turns(empty, plans).count() == 0


def test_long_conversation(spark):
    n = 20_000
    table = spark.range(n).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Turn ', id, '.') text")
    plan = talk.plan_repairs(table).first()
    assert plan.cost == 0 and plan.audit == "K" * n
