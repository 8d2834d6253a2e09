"""Cheapest repairs that make chat conversations readable as training examples.

A repaired conversation is empty, or an optional system message followed by
user and assistant messages in turn. Every message is kept, given the role user
or assistant, or deleted; empty messages of either role can be inserted.

A conversation's signature has one symbol per message for its role and fault.
All signatures together form an automaton whose nodes are their distinct
endings. The cheapest way from a node to the end depends only on the node and on
what the grammar expects there, so it is computed once for all conversations that
end alike. Signatures sorted by their reverse walk over these nodes depth first:
a task keeps the nodes of one conversation and drops those that no later one needs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.tables import stored
from reviewlens.llm.words import WHITE_SPACE

LAWFUL = {"su", "ua", "au"}  # initials of neighbouring roles
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1  # costs; keeping is free
LOST = "x"  # a blank or repeated message, which must go; other symbols are role initials, in capitals if truncated

# What has been written so far: nothing, a system message, a user message, an assistant message.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
AFTER = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
COMPLETE = (START, ASSISTANT)
UNREACHABLE = 1 << 60

FAULTS = ["blank", "duplicate", "truncated", "illegal", "gaps"]
TEXTS = ("reverse", "audit", "repaired_sha256")
SUMMARY = ", ".join(f"{f} long" for f in FAULTS)
REPAIR = f"conv_id long, {SUMMARY}, cost long, audit string"


class Step(NamedTuple):
    """The best continuation from one node in one grammar state; steps compare by cost, then by edit."""
    cost: int
    edit: str  # D, K and R use up the node's message, I does not; empty at the end of a complete conversation
    state: int


def node(symbol: str | None, after: list[Step]) -> list[Step]:
    """The best step in each state at a message with this symbol, given those after it; symbol None is the end.

    No two ways on start with the same edit, so the first one settles ties between audits.
    """
    steps = []
    for state in STATES:
        if symbol is None:
            steps.append(Step(0 if state in COMPLETE else UNREACHABLE, "", state))
            continue
        found = [Step(after[state].cost + DELETE, "D", state)]
        if symbol != LOST:
            late = TRUNCATED if symbol.isupper() else 0
            for role, then in AFTER[state].items():
                if role == symbol.lower():
                    found.append(Step(after[then].cost + late, "K", then))
                if role != "s":
                    found.append(Step(after[then].cost + late + REROLE, "R", then))
        steps.append(min(found))
    # An insertion leads to another state at the same message. Two in a row pay only before a first user message.
    from_user, from_assistant = Step(steps[ASSISTANT].cost + INSERT, "I", ASSISTANT), Step(steps[USER].cost + INSERT, "I", USER)
    steps[USER], steps[ASSISTANT] = min(steps[USER], from_user), min(steps[ASSISTANT], from_assistant)
    for state in (START, SYSTEM):
        steps[state] = min(steps[state], Step(steps[USER].cost + INSERT, "I", USER))
    return steps


class Endings:
    """The nodes along the signature read last; consecutive signatures share those of their common ending."""

    def __init__(self) -> None:
        self.symbols: list[str] = []
        self.nodes = [node(None, [])]

    def repair(self, reverse: str) -> tuple[int, str]:
        """Cost and audit for a signature given from its end to its start."""
        shared = 0
        while shared < min(len(reverse), len(self.symbols)) and reverse[shared] == self.symbols[shared]:
            shared += 1
        del self.symbols[shared:], self.nodes[shared + 1 :]
        for symbol in reverse[shared:]:
            self.nodes.append(node(symbol, self.nodes[-1]))
            self.symbols.append(symbol)
        place, step, audit = len(reverse), self.nodes[-1][START], []
        cost = step.cost
        while step.edit:
            audit.append(step.edit)
            place -= step.edit != "I"
            step = self.nodes[place][step.state]
        return cost, "".join(audit)


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[dict]]]:
    """Each conversation's id and its rows, from rows sorted by conversation, without holding them."""
    return groupby((row for batch in batches for row in batch.to_pylist()), key=lambda row: row["conv_id"])


def _in_batches(rows: Iterator[dict], names: list[str]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(n, pa.string() if n in TEXTS else pa.int64()) for n in names])
    while part := list(islice(rows, 1000)):
        yield pa.RecordBatch.from_pylist(part, schema)


def signature(rows: Iterable[dict]) -> dict:
    """The faults of a conversation's messages (turn, initial, fault) in order, and its symbols from last to first."""
    faults, symbols, illegal, turns, first, last, before = Counter(), [], 0, 0, None, None, None
    for row in rows:
        initial, fault, turn = row["initial"], row["fault"], row["turn"]
        faults[fault] += 1
        symbol = LOST if fault in ("b", "d") else initial if initial in ("s", "u", "a") else "o"
        symbols.append(symbol.upper() if fault == "t" else symbol)
        illegal += before is not None and before + initial not in LAWFUL
        before = initial
        if turn is not None:
            turns, first, last = turns + (turn != last), turn if first is None else first, turn
    return {"reverse": "".join(reversed(symbols)), "blank": faults["b"], "duplicate": faults["d"], "truncated": faults["t"],
            "illegal": illegal, "gaps": last - first + 1 - turns if turns else 0}


def _signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _in_batches(({"conv_id": conv_id, **signature(rows)} for conv_id, rows in _conversations(batches)), ["conv_id", "reverse", *FAULTS])


def _audits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endings, done = Endings(), (None, None)
    for batch in batches:
        costs, audits = [], []
        for reverse in batch.column(1).to_pylist():
            if reverse != done[0]:
                done = reverse, endings.repair(reverse)
            costs.append(done[1][0])
            audits.append(done[1][1])
        yield pa.record_batch([batch.column(0), *batch.columns[2:], pa.array(costs, pa.int64()), pa.array(audits, pa.string())],
                              ["conv_id", *FAULTS, "cost", "audit"])


def repaired(rows: Iterable[tuple[str, str]], audit: str) -> Iterator[tuple[str, str]]:
    """The messages (role, text) after the edits of the audit."""
    rows, last = iter(rows), ""
    for edit in audit:
        role, text = next(rows) if edit != "I" else ("", "")
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if last == "u" else "user"
        last = role[:1]
        yield role, text


def digested(rows: Iterator[dict]) -> dict:
    """The plan, which comes first, with the digest of the repaired messages."""
    plan, digest, separator = next(rows)["plan"], sha256(), ""
    for role, text in repaired(((r["role"], r["text"]) for r in rows), plan["audit"]):
        digest.update(f"{separator}{role}:{text}".encode())
        separator = "\n"
    return plan | {"repaired_sha256": digest.hexdigest()}


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _in_batches((digested(rows) for _, rows in _conversations(batches)), ["conv_id", *FAULTS, "cost", "audit", "repaired_sha256"])


def fault(text: Column) -> Column:
    """b for a text of white space alone, t for one that does not end with . ! or ?, else an empty string."""
    last = F.right(F.rtrim(text, F.lit(WHITE_SPACE.decode())), F.lit(1))
    return F.when(last == "", "b").when(~last.isin(".", "!", "?"), "t").otherwise("")


def conversation_repairs(messages: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation of messages (conv_id, turn, role, text).

    Messages are read by turn, nulls first, equal turns by role and a digest of
    the text. A null role or text counts as one space; rows without a conv_id
    are one conversation. Returns, per conversation:

    * blank, duplicate, truncated: messages by their first fault
    * illegal: neighbours whose roles do not follow each other
    * gaps: turn numbers missing between the first and the last
    * cost and audit: the cheapest edits, one letter each for Keep, Rerole,
      Delete and Insert; the least audit in ASCII order if several cost as little
    * repaired_sha256: digest of the repaired `role:text` lines

    Texts are shuffled once and stream through a task, so a very long
    conversation takes one letter of memory per message. An empty table gives no rows.
    """
    text, role = (F.coalesce(F.col(c), F.lit(" ")) for c in ("text", "role"))
    messages = messages.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    messages = messages.withColumn("digest", F.unhex(F.sha2("text", 256)))
    order = ["conv_id", "turn", "role", "digest"]

    repeated = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    short = messages.select(*order, fault(F.col("text")).alias("fault")).repartition("conv_id")  # also serves the window
    faulty = short.withColumn("fault", F.when(repeated & (F.col("fault") != "b"), "d").otherwise(F.col("fault")))
    signed = stored(faulty.sortWithinPartitions(*order).select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault")
                    .mapInArrow(_signatures, f"conv_id long, reverse string, {SUMMARY}"))
    # Conversations with equal signatures can be spread over several tasks.
    audits = signed.repartitionByRange("reverse", "conv_id").sortWithinPartitions("reverse").mapInArrow(_audits, REPAIR)

    plans = audits.select("conv_id", F.struct("*").alias("plan"))
    together = messages.unionByName(plans, allowMissingColumns=True).repartition("conv_id")
    return (together.sortWithinPartitions("conv_id", F.col("plan").isNull(), *order[1:]).select("conv_id", "role", "text", "plan")
            .mapInArrow(_digests, f"{REPAIR}, repaired_sha256 string"))
