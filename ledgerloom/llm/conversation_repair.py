"""Finding and mending broken turn structure in conversations.

A sound conversation may open with a system turn, then alternates between user
and assistant and ends with the assistant. The cheapest edits that restore this
depend only on a conversation's signature: one letter for each turn's role and
fault. Signatures that end alike share their mending from there on. So the
distinct signatures of all conversations are sorted from the end, and one pass
over them builds an automaton with a node for each distinct ending. Each node
holds, for every state of the grammar, the least cost to go and the first edit
of the way there; it is worked out once, however many conversations end so.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.rows import never_null
from ledgerloom.operators.shipping import ship_by_value

SPACE = " \t\n\x0b\x0c\r"
DELETE, INSERT, RELABEL = 3, 2, 2  # costs of the edits; keeping a turn is free
CUT_SHORT = 1  # added for a turn that stays although its text breaks off

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
AFTER = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
MADE = ("user", "user", "assistant", "user")  # the role that a new or relabelled turn gets in each state
FINAL = (0, 3)

Node = list[tuple[float, str, int]]  # for each state: cost to go, edit, and the state after that edit


def end_node() -> Node:
    """The node of the empty ending: no turn is left."""
    return with_insertions([(0, "", s) if s in FINAL else (float("inf"), "", s) for s in range(len(AFTER))])


def with_insertions(node: Node) -> Node:
    for _ in AFTER:  # more insertions in a row than states cannot pay
        node = [min(best, (INSERT + node[to][0], "I", to)) for best, to in zip(node, _made_states())]
    return node


def _made_states() -> list[int]:
    return [steps[role[0]] for steps, role in zip(AFTER, MADE)]


def node_before(sign: str, rest: Node) -> Node:
    """The node for a turn with ``sign`` followed by the ending of ``rest``.

    Equal costs are settled by the edit's letter, which gives the least audit in
    byte order, as a state has one way at most for each letter.
    """
    late = CUT_SHORT * sign.isupper()
    node = []
    for state, made in enumerate(_made_states()):
        options = [(DELETE + rest[state][0], "D", state)]
        if sign != "d":
            options.append((RELABEL + late + rest[made][0], "R", made))
            kept = AFTER[state].get(sign.lower())
            if kept is not None:
                options.append((late + rest[kept][0], "K", kept))
        node.append(min(options))
    return with_insertions(node)


def read_audit(nodes: list[Node]) -> str:
    """The edits from the last of ``nodes``, which are those of a signature's endings, shortest first."""
    edits, state, at = [], 0, len(nodes) - 1
    while True:
        _, edit, state = nodes[at][state]
        if not edit:
            return "".join(edits)
        edits.append(edit)
        at -= edit != "I"


def audit_signatures(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``cost`` and ``audit`` of signatures that come sorted from their ends.

    Sorted so, a signature shares its longest known ending with the one before
    it. Only the nodes along one signature are ever held.
    """
    before, nodes = "", [end_node()]
    for batch in batches:
        found = []
        for signature in batch["signature"]:
            turned = signature[::-1]
            shared = next((i for i, (a, b) in enumerate(zip(before, turned)) if a != b), min(len(before), len(turned)))
            del nodes[shared + 1 :]
            for sign in turned[shared:]:
                nodes.append(node_before(sign, nodes[-1]))
            before = turned
            found.append((signature, int(nodes[-1][0][0]), read_audit(nodes)))
        yield pd.DataFrame(found, columns=["signature", "cost", "audit"])


def _plain(turns: DataFrame) -> DataFrame:
    text = [F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]
    return turns.select(F.col("conv_id").cast("string"), "turn", *text)


ORDER = [F.asc_nulls_first, F.asc, F.asc]


def _order() -> list[Column]:
    return [by(c) for by, c in zip(ORDER, ("turn", "role", "text"))]


def find_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest edits of every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``
    may name further ``conv_id`` values that have no turns (any more). Turns
    are read by number, nulls first, equal ones by role and text. A null role
    or text counts as one space; null is a ``conv_id`` like any other.

    Columns: ``conv_id``; ``gaps`` (missing numbers between the first turn and
    the last); ``blank``, ``duplicate`` (role and text came before) and
    ``truncated`` turns (no full stop, question or exclamation mark at the end), each turn
    counted for the first of these; ``illegal`` neighbours; ``cost`` and
    ``audit``: the edits in order, K(eep), R(elabel), D(elete) and I(nsert). Blank
    and duplicate turns are always deleted. Conversations without turns have zeros and no edits.
    """
    order = Window.partitionBy("conv_id").orderBy(*_order())
    copies = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    shown = F.rtrim("text", F.lit(SPACE))
    initial = F.substring("role", 1, 1)
    marked = (
        _plain(turns).repartition("conv_id")
        .select("conv_id", "turn", "role", "text", (F.row_number().over(copies) > 1).alias("again"))
        .select(
            "conv_id", "turn", F.row_number().over(order).alias("place"), F.lag("turn").over(order).alias("last_turn"),
            initial.alias("initial"), F.concat(F.lag(initial).over(order), initial).alias("meeting"),
            F.when(shown == "", "blank").when(F.col("again"), "duplicate")
            .when(~F.substring(shown, -1, 1).isin(".", "!", "?"), "truncated").alias("fault"),
        )
    )
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    sign = F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault").isNotNull(), F.upper(role)).otherwise(role)
    marked = marked.withColumn("sign", sign)
    if conversations is not None:
        marked = marked.unionByName(conversations.select(F.col("conv_id").cast("string")).distinct(), allowMissingColumns=True)
    new_turn = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("last_turn"))
    span = F.max("turn") - F.min("turn") + 1 - F.count_if(new_turn)
    faults = marked.groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).cast("bigint").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if(~F.col("meeting").isin("su", "ua", "au")).alias("illegal"),
        F.coalesce(F.expr("listagg(sign, '') WITHIN GROUP (ORDER BY place)"), F.lit("")).alias("signature"),
    ).checkpoint()
    from_end = F.reverse("signature")
    audits = (
        faults.select("signature").distinct().repartitionByRange(from_end).sortWithinPartitions(from_end)
        .mapInPandas(audit_signatures, "signature string, cost bigint, audit string")
    )
    kind = turns.schema["conv_id"].dataType
    return faults.join(audits, "signature").drop("signature").withColumn("conv_id", F.col("conv_id").cast(kind))


def apply_edits(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Mended turns from rows in which each conversation's audit comes before its turns."""
    conversation, edits, state, place, digest = None, iter(()), 0, 0, hashlib.sha256()

    def add(edit: str, role: str, text: str) -> tuple:
        nonlocal state, place
        digest.update(f"{'' if place == 0 else chr(10)}{role}:{text}".encode())
        state, place = AFTER[state][role[0]], place + 1
        return conversation, place, edit, role, text, digest.hexdigest()

    def run(role: str | None, text: str) -> Iterator[tuple]:
        """The edits up to the one of the turn given, or all that are left when there is none."""
        for edit in edits:
            if edit == "I":
                yield add(edit, MADE[state], "")
                continue
            if edit != "D":
                yield add(edit, role if edit == "K" else MADE[state], text)
            return

    columns = ["conv_id", "place", "edit", "role", "text", "sha256_so_far"]
    for batch in batches:
        found: list[tuple] = []
        for conv_id, audit, role, text in batch[["conv_id", "audit", "role", "text"]].itertuples(index=False):
            if audit is None:
                found += run(role, text)
            else:
                found += run(None, "")
                conversation, edits, state, place, digest = conv_id, iter(audit), 0, 0, hashlib.sha256()
        yield pd.DataFrame(found, columns=columns)
    yield pd.DataFrame(list(run(None, "")), columns=columns)


def mend_conversations(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of all conversations after the edits that :func:`find_repairs` chose.

    Columns: ``conv_id``, ``place`` (from 1), ``edit`` (K, R or I), ``role``,
    ``text`` and ``sha256_so_far``, a checksum of the lines ``role:text`` of the
    conversation up to this turn. Inserted turns have an empty text for someone to fill in.
    Turns stream through in order, so a conversation may be longer than memory.
    """
    plans = repairs.select(F.col("conv_id").cast("string"), "audit")
    rows = _plain(turns).unionByName(plans, allowMissingColumns=True).repartition("conv_id")
    mended = rows.sortWithinPartitions("conv_id", F.col("audit").isNull(), *_order()).mapInPandas(
        apply_edits, "conv_id string, place bigint, edit string, role string, text string, sha256_so_far string"
    )
    return mended.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """:func:`find_repairs` with ``repaired_sha256``, the checksum of each conversation once mended."""
    repairs = find_repairs(turns, conversations).checkpoint()
    whole = mend_conversations(turns, repairs).groupBy(never_null("conv_id").alias("key")).agg(
        F.max_by("sha256_so_far", "place").alias("repaired_sha256")
    )
    nothing = F.lit(hashlib.sha256().hexdigest())
    return (
        repairs.withColumn("key", never_null("conv_id")).join(whole, "key", "left").drop("key")
        .withColumn("repaired_sha256", F.coalesce("repaired_sha256", nothing))
    )


ship_by_value(__name__)
