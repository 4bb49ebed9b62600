"""Repairing the turns of conversations with the cheapest edits.

A sound conversation starts with at most one system turn, and then user and assistant
take turns.  What an edit costs depends on a turn's role and fault only, so every
conversation is reduced to a signature with one letter a turn.  Conversations that end
alike share the nodes of one automaton, built from the end: a node is a signature's
suffix, and for each state of the role grammar it holds the least cost from there on and
the edits that reach it.  Signatures sorted by their reverse meet in neighbours, so every
node is worked out once and used by all conversations that end with it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlake.sources.tables import stored

SPACE = " \t\n\x0b\x0c\r"
LEGAL = {"su", "ua", "au"}
KEEP_TRUNCATED, REROLE, DELETE, INSERT = 5, 1, 2, 5
ROLES = {"u": "user", "a": "assistant"}

# States of the role grammar: nothing yet, after the system turn, after a user's turn,
# after an assistant's turn.  Each expects one role next; a system turn may only be first.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
EXPECTED = {EMPTY: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
AFTER = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}

# The least cost from a state on, and the edits as (first letter, the edits after it).
Option = tuple[int, tuple | None]


def with_inserts(node: list[Option | None]) -> list[Option]:
    """Also consider inserting the expected turn in every state."""
    changed = True
    while changed:
        changed = False
        for state, after in AFTER.items():
            if node[after] is None:
                continue
            option = (INSERT + node[after][0], ("I", node[after][1]))
            if node[state] is None or _rank(option) < _rank(node[state]):
                node[state], changed = option, True
    return node


def _rank(option: Option) -> tuple[int, str]:
    # options of a state differ in their first edit, so later ones never decide
    return option[0], option[1][0] if option[1] else ""


def end_node() -> list[Option]:
    """The node of the empty suffix: a conversation may be empty or end with the assistant."""
    return with_inserts([(0, None), None, None, (0, None)])


def node_before(letter: str, rest: list[Option]) -> list[Option]:
    """The node of a suffix from its first letter and the node of what follows."""
    node = []
    kind, truncated = letter.lower(), KEEP_TRUNCATED if letter.isupper() else 0
    for state in range(4):
        options = [(DELETE + rest[state][0], ("D", rest[state][1]))]
        after = AFTER[state]
        if kind != "d":
            options.append((REROLE + truncated + rest[after][0], ("R", rest[after][1])))
        if kind == EXPECTED[state]:
            options.append((truncated + rest[after][0], ("K", rest[after][1])))
        if kind == "s" and state == EMPTY:
            options.append((truncated + rest[SYSTEM][0], ("K", rest[SYSTEM][1])))
        node.append(min(options, key=_rank))
    return with_inserts(node)


def _shared_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(signature, cost, audit) for signatures in the order of their reverse."""
    nodes, before = [end_node()], ""  # nodes[n]: the last n turns of the signature before
    for batch in batches:
        costs, audits = [], []
        for signature in batch.column("signature").to_pylist():
            backwards = signature[::-1]
            shared = next((i for i, (a, b) in enumerate(zip(backwards, before)) if a != b),
                          min(len(backwards), len(before)))
            del nodes[shared + 1:]
            for letter in backwards[shared:]:
                nodes.append(node_before(letter, nodes[-1]))
            before = backwards
            cost, edits = nodes[-1][EMPTY]
            audit = []
            while edits:
                audit.append(edits[0])
                edits = edits[1]
            costs.append(cost)
            audits.append("".join(audit))
        yield pa.RecordBatch.from_arrays([batch.column("signature"), pa.array(costs, pa.int64()), pa.array(audits, pa.string())],
                                         names=["signature", "cost", "audit"])


def cheapest_audits(signatures: DataFrame) -> DataFrame:
    """(signature, cost, audit) for every distinct ``signature``."""
    distinct = signatures.select("signature").distinct()
    return (distinct.repartitionByRange(F.reverse("signature")).sortWithinPartitions(F.reverse("signature"))
            .mapInArrow(_shared_suffixes, "signature string, cost long, audit string"))


def _ordered(rows: DataFrame, *first: Column) -> DataFrame:
    """Whole conversations in their order, each in one partition; they pass through it row by row."""
    return rows.repartition("id").sortWithinPartitions("id", *first, F.col("turn").asc_nulls_first(), "role", "digest")


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal"]


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its turns in order: signature and counts."""
    def close() -> None:
        out["id"].append(current)
        out["signature"].append("".join(letters))
        turns = (0 if last_turn is None else last_turn - first_turn + 1) - distinct
        for name, value in zip(COUNTS, (turns, *(faults[x] for x in "bdt"), illegal)):
            out[name].append(value)

    started, id_type = False, None
    for batch in batches:
        id_type = batch.schema.field("id").type
        out = {name: [] for name in ["id", "signature", *COUNTS]}
        columns = [batch.column(name).to_pylist() for name in ("id", "turn", "role", "fault")]
        for conversation, turn, role, fault in zip(*columns):
            if not started or conversation != current:
                if started:
                    close()
                started, current, letters, initial = True, conversation, [], None
                first_turn = last_turn = None
                distinct = illegal = 0
                faults = dict.fromkeys("bdt", 0)
            if turn is not None and turn != last_turn:
                first_turn = turn if first_turn is None else first_turn
                last_turn, distinct = turn, distinct + 1
            if initial is not None and initial + role[:1] not in LEGAL:
                illegal += 1
            initial = role[:1]
            if fault:
                faults[fault] += 1
            letter = initial if initial in ("s", "u", "a") else "x"
            letters.append("d" if fault in ("b", "d") else letter.upper() if fault else letter)
        yield _record(out, id_type)
    if started:
        out = {name: [] for name in ["id", "signature", *COUNTS]}
        close()
        yield _record(out, id_type)


def _record(columns: dict[str, list], id_type: pa.DataType) -> pa.RecordBatch:
    types = {"id": id_type, "signature": pa.string(), "role": pa.string(), "text": pa.string(), "sha256": pa.string()}
    return pa.RecordBatch.from_pydict({name: pa.array(values, types.get(name, pa.int64())) for name, values in columns.items()})


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns; each conversation's audit comes before its turns."""
    audit, at, position, last = "", 0, 0, ""

    def inserted() -> None:
        nonlocal at
        while at < len(audit) and audit[at] == "I":
            add("u" if last != "u" else "a", None, "")
            at += 1

    def add(initial: str, role: str | None, text: str) -> None:
        nonlocal position, last
        for name, value in zip(out, (current, position, ROLES[initial] if role is None else role, text)):
            out[name].append(value)
        position, last = position + 1, initial

    for batch in batches:
        out = {"id": [], "position": [], "role": [], "text": []}
        for current, plan, role, text in zip(*[batch.column(n).to_pylist() for n in ("id", "audit", "role", "text")]):
            if plan is not None:
                audit, at, position, last = plan, 0, 0, ""
            else:
                edit, at = audit[at], at + 1
                if edit == "K":
                    add(role[:1], role, text)
                elif edit == "R":
                    add("u" if last != "u" else "a", None, text)
            inserted()
        yield _record(out, batch.schema.field("id").type)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """sha256 of every conversation's ``role:text`` lines, from its turns in order."""
    digest, current, id_type = None, None, None
    for batch in batches:
        id_type = batch.schema.field("id").type
        out = {"id": [], "sha256": []}
        for conversation, position, role, text in zip(*[c.to_pylist() for c in batch.columns]):
            if position == 0:
                if digest:
                    out["id"].append(current)
                    out["sha256"].append(digest.hexdigest())
                digest, current = hashlib.sha256(), conversation
            digest.update(f"{'' if position == 0 else chr(10)}{role}:{text}".encode())
        yield _record(out, id_type)
    if digest:
        yield _record({"id": [current], "sha256": [digest.hexdigest()]}, id_type)


class Repair:
    """The cheapest repair of every conversation in ``turns``.

    Keeping a turn costs 0, giving it the user's or assistant's role 1, deleting it 2,
    inserting an empty turn of either 5; keeping a truncated turn costs 5 more.  Blank
    turns, and those whose role and text occurred before in the conversation, have to
    go.  Of equally cheap repairs the one whose audit (the edits' initials) sorts first
    is taken.  Turns without a number come first; those with the same number follow
    their role and then a hash of their text.  A null role or text counts as a space, and turns
    without an id are one conversation.  Other columns are ignored.

    A conversation's turns pass through one task, which keeps one letter for each.
    """

    def __init__(self, turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text"):
        role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in (role_col, text_col))
        self.id_col = id_col
        self.turns = turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"),
                                  text.alias("text"), F.unhex(F.md5(text)).alias("digest"))
        self.verdicts = self._judge()

    def _judge(self) -> DataFrame:
        """(id, signature, counts, cost, audit) per conversation."""
        trimmed = F.rtrim(F.col("text"), F.lit(SPACE))
        seen = F.row_number().over(Window.partitionBy("id", "role", "digest").orderBy("turn"))
        facts = self.turns.select(
            "id", "turn", "role", "digest", (F.length(trimmed) == 0).alias("blank"),
            (~F.right(trimmed, F.lit(1)).isin(".", "!", "?")).alias("truncated")).withColumn("seen", seen)
        fault = F.when(F.col("blank"), "b").when(F.col("seen") > 1, "d").when(F.col("truncated"), "t")
        id_type = self.turns.schema["id"].dataType.simpleString()
        counts = ", ".join(f"{name} long" for name in COUNTS)
        found = stored(_ordered(facts.select("id", "turn", "role", "digest", fault.alias("fault")))
                       .mapInArrow(_summaries, f"id {id_type}, signature string, {counts}"))
        return stored(found.join(cheapest_audits(found), "signature"))

    def repaired_turns(self) -> DataFrame:
        """(id, position, role, text) after the repair; partitions hold whole conversations in order."""
        return self._repaired().withColumnRenamed("id", self.id_col)

    def _repaired(self) -> DataFrame:
        audits = self.verdicts.select("id", "audit")
        rows = self.turns.unionByName(audits, allowMissingColumns=True)
        id_type = self.turns.schema["id"].dataType.simpleString()
        return _ordered(rows, F.col("audit").isNull()).mapInArrow(
            _edited, f"id {id_type}, position long, role string, text string")

    def report(self, conversations: DataFrame | None = None) -> DataFrame:
        """Counts of faults, cost, audit and a digest of the repaired turns per conversation.

        ``conversations`` lists ids to report even if they have no turns: with zeros, an
        empty audit and the digest of an empty text.
        """
        id_type = self.turns.schema["id"].dataType.simpleString()
        digests = self._repaired().mapInArrow(_digests, f"id {id_type}, sha256 string")
        found = self.verdicts.alias("v").join(digests.alias("d"), F.col("v.id").eqNullSafe(F.col("d.id")), "left").select(
            F.col("v.id").alias("id"), *COUNTS, "cost", "audit", "sha256")
        if conversations is not None:
            ids = conversations.select(F.col(self.id_col).alias("own")).distinct()
            found = ids.join(found, F.col("own").eqNullSafe(F.col("id")), "left").drop("id").withColumnRenamed("own", "id")
        return found.select(
            F.col("id").alias(self.id_col), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in [*COUNTS, "cost"]],
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
