"""Repair the structure of conversations: an optional system turn, then user and assistant turns by turns.

Each conversation is repaired by its cheapest edits. Keeping a turn costs
nothing, giving it another role 2, deleting it 3, and adding an empty turn 2. A
blank or repeated turn has to go; a turn that breaks off adds 1 if it stays. The
edits are written as an audit of the letters K, R, D and I; among equally cheap
ones the audit that sorts first counts.

The cheapest edits are a lightest derivation, found as Knuth generalised
Dijkstra's search: finished items wait on an agenda, the lightest is taken off
first and is final, and new items are deduced from it. An item says that the rows
from one place to the end of a block lead from one state to another. The blocks
of a long conversation are repaired by themselves and then joined in pairs, so a
conversation of any length is spread over many tasks.
"""

from __future__ import annotations

import re
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import stored

#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
STEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
#: The state that the next user or assistant turn leads to, and those in which a conversation may end.
NEXT, ENDS = {0: 2, 1: 2, 2: 3, 3: 2}, (0, 3)
ROLE = {2: "user", 3: "assistant"}
RETYPE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
#: A row is one letter: its role (user, assistant, system, other) in each kind of fault.
SOUND, BLANK, REPEATED, BROKEN = "uasx", "0123", "4567", "UASX"
_FAULTS = str.maketrans(BLANK + REPEATED + BROKEN, SOUND * 3)
_STEP = re.compile(f"[{BLANK}{REPEATED}]+|.")
_SPACE = r"\x20\x09-\x0D"

Spans = dict[tuple[int, int], tuple[int, str]]


@lru_cache(50_000)
def lightest_spans(rows: str) -> Spans:
    """The cheapest (cost, audit) that turns ``rows`` into a way from one state to another, for all pairs of states.

    The agenda is ordered by cost, rows used and audit. Each deduction makes that
    larger and keeps the order of two audits, since it puts letters before them.
    """
    steps = _STEP.findall(rows)
    agenda = [(0, 0, "", state, state) for state in range(4)]
    final: dict[tuple[int, int, int], tuple[int, str]] = {}
    while agenda:
        cost, used, audit, state, end = heappop(agenda)
        if (used, state, end) in final:
            continue
        final[used, state, end] = cost, audit
        into = [s for s, t in NEXT.items() if t == state]
        for s in into:
            heappush(agenda, (cost + INSERT, used, f"I{audit}", s, end))
        if used == len(steps):
            continue
        step = steps[-1 - used]
        heappush(agenda, (cost + DELETE * len(step), used + 1, "D" * len(step) + audit, state, end))
        if step[0] in SOUND + BROKEN:
            paid = cost + (CUT_OFF if step in BROKEN else 0)
            for s in into:
                heappush(agenda, (paid + RETYPE, used + 1, f"R{audit}", s, end))
            for (s, role), t in STEPS.items():
                if t == state and role == step.lower():
                    heappush(agenda, (paid, used + 1, f"K{audit}", s, end))
    return {(state, end): best for (used, state, end), best in final.items() if used == len(steps)}


def join_spans(parts: list[Spans]) -> Spans:
    """Spans over neighbouring blocks as spans over all of them."""
    while len(parts) > 1:
        pairs = [parts[i:i + 2] for i in range(0, len(parts), 2)]
        parts = [p[0] if len(p) == 1 else _joined(*p) for p in pairs]
    return parts[0]


def _joined(left: Spans, right: Spans) -> Spans:
    out: Spans = {}
    for (a, b), (cost, audit) in left.items():
        for c in range(4):
            if (b, c) in right:
                both = cost + right[b, c][0], audit + right[b, c][1]
                out[a, c] = min(out.get((a, c), both), both)
    return out


def _span_rows(batches):
    for batch in batches:
        spans = [[(a, b, *best) for (a, b), best in lightest_spans(rows).items()] for rows in batch.column(2).to_pylist()]
        kind = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
        cells = pa.array([[dict(zip("a b cost audit".split(), s)) for s in x] for x in spans], kind)
        yield pa.RecordBatch.from_arrays([*batch.columns, cells], ["conv_id", "block", "rows", "spans"])


def _plan_rows(batches):
    for batch in batches:
        out = []
        for blocks in batch.column(1).to_pylist():
            rows = "".join(b["rows"] for b in blocks)
            spans = join_spans([{(s["a"], s["b"]): (s["cost"], s["audit"]) for s in b["spans"]} for b in blocks])
            roles = rows.translate(_FAULTS).lower()
            follow = sum(roles.count(x) for x in ("su", "ua", "au"))  # none of them overlaps itself
            count = lambda letters: sum(map(rows.count, letters))
            out.append((count(BLANK), count(REPEATED), count(BROKEN), len(rows) - 1 - follow, *min(spans[0, e] for e in ENDS if (0, e) in spans)))
        kinds = [pa.int64()] * 5 + [pa.string()]
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(zip(*out), kinds))],
                                         ["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def _in_order(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    said, by = (F.coalesce(F.col(c), F.lit(" ")) for c in (text, role))
    return turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), by.alias("role"), said.alias("text"),
                        F.xxhash64(by, said).alias("mark"))


def _letter(kind: str) -> Column:
    place = F.greatest(F.instr(F.lit("uas"), F.substring("role", 1, 1)), F.lit(0))
    return F.substring(F.lit(kind), F.when((place == 0) | (F.col("role") == ""), 4).otherwise(place), F.lit(1))


def plan_repairs(turns: DataFrame, *, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                 block: int = 1024) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    Returns a row for each conversation: conv_id, gaps (turn numbers missing
    between the first and the last), blank, duplicate and truncated turns (each
    turn by its first fault), illegal (neighbours whose roles may not follow each
    other), cost and audit. Turns are taken by ``turn``, nulls first; equal ones by
    role and a hash of role and text. A null role or text counts as one space, and
    turns without a conversation form one. An empty table has no conversations.
    Repeated rows are repeated turns. Other columns play no part.
    """
    rows = _in_order(turns, conv_id, turn, role, text)
    blank, ended = ~F.col("text").rlike(f"[^{_SPACE}]"), F.col("text").rlike(rf"[.!?][{_SPACE}]*\z")
    letter = F.when(blank, _letter(BLANK)).when(ended, _letter(SOUND)).otherwise(_letter(BROKEN))
    # Copies are counted before they move, so that none of them, however common, fills a task.
    seen = rows.groupBy("conv_id", "turn", "role", "mark", letter.alias("letter")).agg(F.count("*").alias("n"))
    first = seen.groupBy(F.col("conv_id").alias("c"), F.col("mark").alias("m")).agg(F.min(F.struct("turn")).alias("first"))
    again = F.when(F.col("letter").isin(*BLANK), F.col("letter")).otherwise(_letter(REPEATED))
    new = F.struct("turn").eqNullSafe(F.col("first"))
    run = F.when(new, F.concat("letter", F.repeat(again, (F.col("n") - 1).cast("int")))).otherwise(F.repeat(again, F.col("n").cast("int")))
    order = ["conv_id", "turn", "role", "mark"]
    marked = seen.join(first, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("mark") == F.col("m"))).select(*order, run.alias("run"))
    placed = stored(marked.repartitionByRange(*order).sortWithinPartitions(*order)
                    .select("conv_id", "turn", "run", F.monotonically_increasing_id().alias("place")), "turns")
    runs = F.array_sort(F.collect_list(F.struct("place", "run")))  # at most ``block`` of them
    blocks = placed.groupBy("conv_id", (F.col("place") - F.pmod("place", F.lit(block))).alias("block")).agg(F.array_join(runs["run"], "").alias("rows"))
    kind = placed.schema["conv_id"].dataType.simpleString()
    spans = blocks.mapInArrow(_span_rows, f"conv_id {kind}, block bigint, rows string, spans array<struct<a:int,b:int,cost:bigint,audit:string>>")
    whole = spans.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "rows", "spans"))).alias("blocks"))
    plans = whole.mapInArrow(_plan_rows, f"conv_id {kind}, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string")
    gaps = (placed.groupBy(F.col("conv_id").alias("c"))
            .agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint").alias("gaps")))
    return plans.join(gaps, F.col("conv_id").eqNullSafe(F.col("c"))).select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def _apply(batches):
    """Rows in order, each conversation's audit before its turns, to the repaired turns."""
    edits, at, state = "", 0, 0
    for batch in batches:
        out = []
        for conv, audit, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if audit is not None:
                edits, at, state = audit, 0, 0
            else:
                if edits[at] == "K":
                    state = STEPS[state, role[0]]
                    out.append((conv, role, text, "K"))
                elif edits[at] == "R":
                    state = NEXT[state]
                    out.append((conv, ROLE[state], text, "R"))
                at += 1
            while edits[at:at + 1] == "I":
                state, at = NEXT[state], at + 1
                out.append((conv, ROLE[state], "", "I"))
        columns = zip(*out) if out else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (batch.schema.field(0).type, *[pa.string()] * 3))],
                                         ["conv_id", "role", "text", "edit"])


def repair_turns(turns: DataFrame, plans: DataFrame, *, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """The repaired turns (conv_id, role, text, edit), by the audits of ``plan_repairs`` for the same turns.

    All turns of a conversation stand together and in order in one partition.
    They stream through, so a long conversation needs no room.
    """
    rows = _in_order(turns, conv_id, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    heads = plans.select("conv_id", "audit").where("audit is not null")
    order = ["conv_id", F.col("audit").isNull(), "turn", "role", "mark"]
    both = heads.unionByName(rows, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(*order)
    kind = rows.schema["conv_id"].dataType.simpleString()
    return both.select("conv_id", "audit", "role", "text").mapInArrow(_apply, f"conv_id {kind}, role string, text string, edit string")
