"""Conversation repair against a search over all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

from ledgerloom.llm import conversation_repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place string, audit string"


def cheapest(turns, faults):
    """Cost, audit and mended turns by trying all edits in order of cost and audit."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return cost, audit, out
        allowed = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        made = [r for r in ("user", "assistant") if r[0] in allowed]
        heap_rows = [(cost + 2, audit + "I", i, r[0], (*out, (r, ""))) for r in made]
        if i < len(turns):
            _, role, text = turns[i]
            late = faults[i] == "truncated"
            heap_rows.append((cost + 3, audit + "D", i + 1, last, out))
            if faults[i] not in ("blank", "duplicate"):
                heap_rows += [(cost + 2 + late, audit + "R", i + 1, r[0], (*out, (r, text))) for r in made]
                if role[:1] and role[:1] in allowed:
                    heap_rows.append((cost + late, audit + "K", i + 1, role[0], (*out, (role, text))))
        for row in heap_rows:
            heapq.heappush(heap, row)


def expected(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        conversations[conv_id].append((turn, " " if role is None else role, " " if text is None else text))
    for conv_id, turns in conversations.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        faults, seen = [], set()
        for _, role, text in turns:
            shown = re.findall("[^\x20\x09-\x0d]", text)
            late = "truncated" if not shown or shown[-1] not in ".!?" else None
            faults.append("blank" if not shown else "duplicate" if (role, text) in seen else late)
            seen.add((role, text))
        numbers = [t for t, *_ in turns if t is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        cost, audit, out = cheapest(turns, faults)
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
        counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        yield (conv_id, gaps, *counts, illegal, cost, audit, digest)


def rows():
    draw = random.Random(5)
    texts = ["Yes.", "No!  \n", "Why?", "and then", "", " \t", None, "語.", "a. b"]
    roles = ["user", "assistant", "user", "assistant", "system", None, "", "tool"]
    out = [
        (None if c == 0 else c, draw.choice([None, *range(12)]), draw.choice(roles), draw.choice(texts), "p", "a")
        for c in range(150) for _ in range(draw.randrange(1, 12))
    ]
    talk = [(999, i, ("user", "assistant")[i % 2], f"turn {i}." + "x" * (i == 7) * 200_000, "p", "a") for i in range(3000)]
    return out + talk


def test_repairs_equal_a_search_over_all_edits(spark):
    turns = spark.createDataFrame(rows(), SCHEMA).repartition(5)
    found = {tuple(r) for r in conversation_repair.repair_report(turns).collect()}
    assert found == set(expected(rows()))


def test_mended_turns(spark):
    turns = spark.createDataFrame(
        [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "user", "Hello?"), (2, 0, "assistant", "Well.")],
        "conv_id bigint, turn bigint, role string, text string",
    )
    repairs = conversation_repair.find_repairs(turns, turns.selectExpr("explode(array(1L, 2L, 3L)) AS conv_id")).checkpoint()
    assert {(r.conv_id, r.cost, r.audit) for r in repairs.collect()} == {(1, 2, "KKR"), (2, 2, "IK"), (3, 0, "")}
    mended = conversation_repair.mend_conversations(turns, repairs).orderBy("conv_id", "place").collect()
    assert [(r.conv_id, r.place, r.edit, r.role, r.text) for r in mended] == [
        (1, 1, "K", "system", "Be brief."), (1, 2, "K", "user", "Hi."), (1, 3, "R", "assistant", "Hello?"),
        (2, 1, "I", "user", ""), (2, 2, "K", "assistant", "Well."),
    ]


def test_endings_are_worked_out_once(monkeypatch):
    import pandas as pd

    made = []
    plain = conversation_repair.node_before
    monkeypatch.setattr(conversation_repair, "node_before", lambda *a: made.append(a[0]) or plain(*a))
    signatures = sorted(["uaua", "suaua", "aaua", "dua", "ua", ""], key=lambda s: s[::-1])
    found = pd.concat(conversation_repair.audit_signatures([pd.DataFrame({"signature": signatures})]))
    endings = {s[i:] for s in signatures for i in range(len(s))}
    assert len(made) == len(endings) and dict(zip(found.signature, found.cost))["dua"] == 3


def test_empty_table(spark):
    assert conversation_repair.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
