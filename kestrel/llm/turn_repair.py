"""Repair of conversations whose turns are missing, empty, repeated, cut short or out of order.

A sound conversation is an optional system turn and then pairs of a user and an assistant turn. The
cheapest edits that make one sound depend only on its signature: the role and fault of each turn. Many
signatures end alike, so they are kept as an automaton with one node per ending. For each node and
grammar state, the cost and the edits to the end are computed once for all conversations that share it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

WHITE = " \t\n\x0b\x0c\r"
# Grammar states, by the turn before: none, system, user, assistant. A conversation may end in the first and last.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# The turn to insert, or to make of another one, in each state.
WANTED = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
DELETE, INSERT, RENAME, TRUNCATED = 3, 2, 2, 1
GONE = "d"  # a turn that must go, whatever its role; other turns are signed s, u, a or -, cut ones S, U, A or _
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")


class EndingAutomaton:
    """One node per ending of a signature, each with its cheapest edits from every grammar state.

    Signatures are taken in the order of their reversed text, so that those with equal endings come
    together. Only the nodes of the current signature are kept: an ending that is left never returns.
    """

    def __init__(self):
        # The empty ending: a conversation that lacks a turn gets it inserted.
        self.signature, self.audit = "", ""
        self.nodes: list[tuple[tuple[int, ...], str]] = [((0, 2 * INSERT, INSERT, 0), ".II.")]
        self.built = 0

    def _node(self, sign: str, rest: tuple[int, ...]) -> tuple[tuple[int, ...], str]:
        """Costs and first edits, per state, of the ending that puts ``sign`` before one with costs ``rest``."""
        plain = []
        for state in range(4):
            edits = [(DELETE + rest[state], "D")]
            if sign != GONE:
                cut = TRUNCATED if sign in "SUA_" else 0
                edits.append((RENAME + cut + rest[WANTED[state]], "R"))
                if (after := AFTER.get((state, sign.lower()))) is not None:
                    edits.append((cut + rest[after], "K"))
            plain.append(min(edits))
        costs, first = [], ""
        for state in range(4):
            once = WANTED[state]
            inserted = min(INSERT + plain[once][0], 2 * INSERT + plain[WANTED[once]][0])
            cost, edit = min(plain[state], (inserted, "I"))
            costs.append(cost)
            first += edit
        self.built += 1
        return tuple(costs), first

    def repair(self, signature: str) -> tuple[int, str]:
        """The least cost, and the edits that reach it: the first in ASCII order where several do.

        No two edits of a turn share an initial, so the best edits follow from the best first edit of each node.
        """
        if signature != self.signature:
            shared, limit = 0, min(len(signature), len(self.signature))
            while shared < limit and signature[-1 - shared] == self.signature[-1 - shared]:
                shared += 1
            del self.nodes[shared + 1:]
            for sign in reversed(signature[:len(signature) - shared]):
                self.nodes.append(self._node(sign, self.nodes[-1][0]))
            self.signature, self.audit = signature, "".join(self._edits(signature))
        return self.nodes[-1][0][START], self.audit

    def _edits(self, signature: str) -> Iterator[str]:
        left, state = len(signature), START
        while (edit := self.nodes[left][1][state]) != ".":
            if edit == "K":
                state = AFTER[state, signature[-left].lower()]
            elif edit != "D":
                state = WANTED[state]
            left -= edit != "I"
            yield edit


def _order() -> list[Column]:
    """Turns in order; a null turn comes first, equal ones by role and by their text's beginning and digest."""
    return [F.col("turn"), F.col("role"), F.substring("text", 1, 40), F.md5(F.col("text").cast("binary"))]


def _signatures(turns: DataFrame) -> DataFrame:
    """One row per conversation with its fault counts and ``signature``. Texts are not moved, only their digests."""
    solid = F.rtrim("text", F.lit(WHITE))
    rows = turns.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), F.struct(*_order()).alias("place"),
                        (solid == "").alias("blank"), (~F.right(solid, F.lit(1)).isin(".", "!", "?")).alias("cut"))
    in_order = Window.partitionBy("conv_id").orderBy("place")
    same = Window.partitionBy("conv_id", "place.role", "place.col4").orderBy("place")
    before = F.lag("initial").over(in_order)
    rows = rows.withColumn("again", F.row_number().over(same) > 1).select(
        "conv_id", "turn", "blank", F.row_number().over(in_order).alias("at"), (~F.col("blank") & F.col("again")).alias("duplicate"),
        (~F.col("blank") & ~F.col("again") & F.col("cut")).alias("truncated"), "initial",
        (before.isNotNull() & ~F.concat(before, "initial").isin("su", "ua", "au")).alias("illegal"),
        (F.col("turn") != F.coalesce(F.lag("turn").over(in_order), F.col("turn") - 1)).alias("new_turn"))
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("-")
    sign = F.when(F.col("blank") | F.col("duplicate"), GONE).when(F.col("truncated"), F.translate(role, "sua-", "SUA_")).otherwise(role)
    signs = F.sort_array(F.collect_list(F.struct("at", sign.alias("sign"))))
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")
    return rows.groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
                                       *(F.count_if(name).alias(name) for name in COUNTS[1:]),
                                       F.array_join(signs["sign"], "").alias("signature"))


def repair_plans(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The faults of every conversation, and the cheapest edits that make it sound.

    ``turns`` has conv_id, turn, role and text; null roles and texts count as empty. Only the first fault
    of a turn counts: ``blank``, ``duplicate`` (role and text seen earlier) or ``truncated`` (no closing
    mark). ``gaps`` counts missing turn numbers and ``illegal`` neighbours that may not follow each other.
    ``audit`` names the edits in order: Keep, Rename to user or assistant (2), Delete (3; a must for blank
    and duplicate turns) and Insert an empty turn (2). A truncated turn that stays adds 1 to ``cost``.
    Conversations named in ``conversations`` (conv_id) without any turn have no faults and no edits.
    """
    found = _signatures(_filled(turns))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").alias("id")).distinct()
        found = ids.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
            F.col("id").alias("conv_id"), *(F.coalesce(name, F.lit(0)).alias(name) for name in COUNTS),
            F.coalesce("signature", F.lit("")).alias("signature"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = EndingAutomaton()
        for batch in batches:
            at = batch.schema.get_field_index("signature")
            repairs = [automaton.repair(signature.as_py()) for signature in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], pa.array([cost for cost, _ in repairs], pa.int64()),
                                              pa.array([audit for _, audit in repairs], pa.string())],
                                             [*batch.schema.names[:at], "cost", "audit"])
    # Conversations with one signature, however many, are dealt over several tasks by their id.
    sorted_ = found.repartitionByRange(F.reverse("signature"), "conv_id").sortWithinPartitions(F.reverse("signature"))
    return sorted_.mapInArrow(run, StructType([*found.schema.fields[:-1], StructField("cost", LongType()), StructField("audit", StringType())]))


def _filled(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def _with_plans(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of each conversation together and in order, behind a first row with its plan."""
    plan = F.struct(*(name for name in plans.columns if name != "conv_id"))
    heads = plans.select("conv_id", plan.alias("plan"), *(F.lit(None).cast(turns.schema[name].dataType).alias(name) for name in ("turn", "role", "text")))
    rows = _filled(turns).select("conv_id", F.lit(None).cast(heads.schema["plan"].dataType).alias("plan"), "turn", "role", "text")
    return heads.union(rows).repartition("conv_id").sortWithinPartitions("conv_id", F.col("plan").isNull(), *_order()).select(
        "conv_id", "plan", "role", "text")


class _Editor:
    """Applies the edits of one plan to the turns of its conversation as they come."""

    def __init__(self, audit: str):
        self.audit, self.at, self.state = audit, 0, START

    def _inserted(self) -> Iterator[tuple[str, str, str]]:
        while self.audit[self.at:self.at + 1] == "I":
            self.at += 1
            self.state = WANTED[self.state]
            yield "I", ROLES[self.state], ""

    def turn(self, role: str, text: str) -> Iterator[tuple[str, str, str]]:
        """The edit, role and text of every repaired turn up to this one."""
        yield from self._inserted()
        edit = self.audit[self.at]
        self.at += 1
        if edit == "K":
            self.state = AFTER[self.state, role[0]]
            yield edit, role, text
        elif edit == "R":
            self.state = WANTED[self.state]
            yield edit, ROLES[self.state], text

    def end(self) -> Iterator[tuple[str, str, str]]:
        return self._inserted()


def _edited(batch: pa.RecordBatch, editor: _Editor | None, head: tuple) -> Iterator[tuple[tuple, _Editor, Iterator]]:
    """For each row of ``batch``: its conversation's head (id, plan) and editor, and the repaired turns it leads to."""
    for key, plan, role, text in zip(*batch.columns):
        if plan.is_valid:
            if editor:
                yield head, editor, editor.end()
            head = key.as_py(), plan.as_py()
            editor = _Editor(head[1]["audit"])
            yield head, editor, iter(())
        else:
            yield head, editor, editor.turn(role.as_py(), text.as_py())


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of every conversation after the edits of ``plans`` (from ``repair_plans``).

    ``place`` numbers them from 0; ``edit`` is K, R or I. Conversations without a remaining turn have no row.
    """
    names = ["conv_id", "place", "edit", "role", "text"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, editor, place, kind = (None, None), None, 0, None

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * 5
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [kind, pa.int64(), *[pa.string()] * 3])], names)
        for batch in batches:
            rows, kind = [], batch.schema.field(0).type
            for now, current, repaired in _edited(batch, editor, head):
                for turn in repaired:
                    rows.append((now[0], place, *turn))
                    place += 1
                if current is not editor:
                    head, editor, place = now, current, 0
            yield packed(rows)
        if editor:
            yield packed([(head[0], at, *turn) for at, turn in enumerate(editor.end(), place)])
    return _with_plans(turns, plans).mapInArrow(run, StructType([turns.schema["conv_id"], *StructType.fromDDL(
        "place bigint, edit string, role string, text string")]))


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``repair_plans`` with ``repaired_sha256``, the digest of each repaired conversation's ``role:text`` lines.

    The digest grows turn by turn, so that a conversation of any length needs little memory.
    """
    plans = repair_plans(turns, conversations)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, editor, digest, empty, schema = (None, None), None, hashlib.sha256(), True, None

        def add(repaired: Iterable[tuple[str, str, str]]) -> None:
            nonlocal empty
            for _, role, text in repaired:
                digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode())
                empty = False

        def packed(done: list[tuple]) -> pa.RecordBatch:
            values = [{"conv_id": key, **plan, "repaired_sha256": sha} for (key, plan), sha in done]
            return pa.RecordBatch.from_pylist(values, schema)
        for batch in batches:
            done = []
            schema = pa.schema([batch.schema.field(0), *batch.schema.field(1).type, ("repaired_sha256", pa.string())])
            for now, current, repaired in _edited(batch, editor, head):
                add(repaired)
                if current is not editor:
                    if editor:
                        done.append((head, digest.hexdigest()))
                    head, editor, digest, empty = now, current, hashlib.sha256(), True
            yield packed(done)
        if editor:
            add(editor.end())
            yield packed([(head, digest.hexdigest())])
    return _with_plans(turns, plans).mapInArrow(run, StructType([*plans.schema, StructField("repaired_sha256", StringType())]))
