"""Repairing conversations so that speakers take turns again.

A sound conversation is an optional system message followed by pairs of a user and an
assistant message, or nothing at all.  Damaged ones are edited at the least cost: a
message is kept, deleted or given the other speaker's role, and an empty one can be put
in anywhere.  Blank messages and repeats of an earlier message must go; one that breaks
off before a full stop may stay at a price.  The edits' initials in order are the
conversation's audit, and of equally cheap repairs the one with the least audit in
ASCII order is chosen.

Four states tell what may follow: nothing said yet, or a system, user or assistant message
last.  Costs are added up from the beginning to the middle of the conversation and
from its end back to the middle.  Where both meet at the least cost, the conversation is
cut in two, and the halves are solved alike, so memory grows with its length only.

Messages are stored in the order of conversations and turns, in parts of similar size.
A conversation that lies in several parts is first solved with one table of costs per part,
which gives the states between parts; then every part is solved by itself.  Only the final
checksum, sequential by nature, reads a conversation in one task, message by message.

A null role or text counts as one space.  Messages come by turn, those without one first,
and messages of one turn by role and a checksum of their text.  Messages without a conv_id form one
conversation.  An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.work import written

#: States: nothing said yet, or the last message's role.
BEGIN, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)

#: The only role that may be put in after each state, as the state it leads to.
_NEXT = {BEGIN: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ENDS = (BEGIN, ASSISTANT)
_ROLES = {USER: "user", ASSISTANT: "assistant"}

#: What a message's letter means: its fault; for others the role's initial, in upper case if it breaks off.
_FAULTS = {"b": "blank", "d": "duplicate", "S": "truncated", "U": "truncated", "A": "truncated", "O": "truncated"}
END = "$"

SPACE = " \t\n\x0b\x0c\r"

#: Edited messages gathered before a batch leaves a task.
BATCH_ROWS = 50_000


@dataclass(frozen=True)
class Costs:
    """Price of each edit; ``truncated`` is added for a message that breaks off and stays."""
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if self.insert < 1:
            raise ValueError("an insertion must cost something")


class Step:
    """The cheapest way from state to state over one message or one part of a conversation.

    ``audits`` orders equally cheap ways; two of them never begin alike, one ending earlier.
    """

    def __init__(self, ways: dict[tuple[int, int], tuple[int, object]]):
        self.moves = [(s, t, cost) for (s, t), (cost, _) in ways.items()]
        self.audits = {pair: audit for pair, (_, audit) in ways.items()}


@lru_cache
def message_step(letter: str, costs: Costs) -> Step:
    """All edits of one message, with insertions before it; END has insertions only."""
    ways: dict = {}

    def offer(begin: int, end: int, cost: int, audit: str) -> None:
        ways[begin, end] = min(ways.get((begin, end), (inf, "")), (cost, audit))
    for begin in STATES:
        state = begin
        for inserted in range(3):
            before, paid = "I" * inserted, inserted * costs.insert
            if letter == END:
                offer(begin, state, paid, before)
            else:
                offer(begin, state, paid + costs.delete, before + "D")
            if letter not in "bd" + END:
                paid += costs.truncated if letter.isupper() else 0
                offer(begin, _NEXT[state], paid + costs.rerole, before + "R")
                if (kept := _kept(state, letter)) is not None:
                    offer(begin, kept, paid, before + "K")
            state = _NEXT[state]
    return Step(ways)


def _kept(state: int, letter: str) -> int | None:
    """The state after keeping a message, if its role may follow."""
    role = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(letter.lower())
    return role if role == _NEXT[state] or (role == SYSTEM and state == BEGIN) else None


def _forward(steps: list[Step], begin: int, end: int, state: int) -> list:
    """Least cost from ``state`` before step ``begin`` to each state before step ``end``."""
    costs = [inf] * 4
    costs[state] = 0
    for step in steps[begin:end]:
        reached = [inf] * 4
        for s, t, cost in step.moves:
            if costs[s] + cost < reached[t]:
                reached[t] = costs[s] + cost
        costs = reached
    return costs


def _backward(steps: list[Step], begin: int, end: int, state: int) -> list:
    """Least cost from each state before step ``begin`` to ``state`` before step ``end``."""
    costs = [inf] * 4
    costs[state] = 0
    for i in range(end - 1, begin - 1, -1):
        reached = [inf] * 4
        for s, t, cost in steps[i].moves:
            if costs[t] + cost < reached[s]:
                reached[s] = costs[t] + cost
        costs = reached
    return costs


def _audits(steps: list[Step], begin: int, end: int, pairs: set[tuple[int, int]]) -> dict:
    """The least audit among the cheapest ways for each (first, last) state of ``pairs``."""
    if end - begin == 1:
        return {pair: steps[begin].audits[pair] for pair in pairs}
    middle = (begin + end) // 2
    there = {s: _forward(steps, begin, middle, s) for s in {s for s, _ in pairs}}
    back = {t: _backward(steps, middle, end, t) for t in {t for _, t in pairs}}
    met = {}
    for s, t in pairs:
        costs = [a + b for a, b in zip(there[s], back[t])]
        met[s, t] = [x for x in STATES if costs[x] == min(costs)]
    left = _audits(steps, begin, middle, {(s, x) for (s, _), xs in met.items() for x in xs})
    right = _audits(steps, middle, end, {(x, t) for (_, t), xs in met.items() for x in xs})
    return {(s, t): min(left[s, x] + right[x, t] for x in xs) for (s, t), xs in met.items()}


def least_audit(steps: list[Step], first: int, lasts: tuple[int, ...]):
    """The cheapest way from state ``first`` to one of ``lasts``, with the least audit."""
    costs = _forward(steps, 0, len(steps), first)
    best = min(costs[t] for t in lasts)
    return min(_audits(steps, 0, len(steps), {(first, t) for t in lasts if costs[t] == best}).values())


def _steps(letters: str, costs: Costs) -> list[Step]:
    return [message_step(letter, costs) for letter in letters]


@lru_cache(100_000)
def _short_audit(letters: str, first: int, lasts: tuple[int, ...], costs: Costs) -> str:
    return least_audit(_steps(letters, costs), first, lasts)


def audit(letters: str, first: int, lasts: tuple[int, ...], costs: Costs) -> str:
    """The edits of a part of a conversation; many short ones are alike and solved once."""
    if len(letters) <= 32:
        return _short_audit(letters, first, lasts, costs)
    return least_audit(_steps(letters, costs), first, lasts)


def _summary(letters: str, costs: Costs) -> tuple[list[int | None], list[int | None]]:
    """For each pair of states the cost of a part and its audit's rank."""
    steps = _steps(letters, costs)
    reached = {s: _forward(steps, 0, len(steps), s) for s in STATES}
    found = _audits(steps, 0, len(steps), {(s, t) for s in STATES for t in STATES if reached[s][t] < inf})
    ranks = {text: rank for rank, text in enumerate(sorted(set(found.values())))}
    pairs = [(s, t) for s in STATES for t in STATES]
    return ([reached[s][t] if (s, t) in found else None for s, t in pairs],
            [ranks[found[pair]] if pair in found else None for pair in pairs])


def _summaries(costs: Costs):
    """Task code that sums up each part of a conversation that lies in several."""
    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_summary(letters, costs) for letters in batch["letters"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["part"], pa.array([c for c, _ in found], pa.list_(pa.int64())),
                 pa.array([r for _, r in found], pa.list_(pa.int64()))], ["conv_id", "part", "costs", "ranks"])
    return sum_up


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The states before and after each part, from the summaries of a conversation's parts."""
    for batch in batches:
        ids, parts, firsts, lasts = [], [], [], []
        for conv_id, summaries in zip(batch["conv_id"].to_pylist(), batch["parts"].to_pylist()):
            steps = [Step({(i // 4, i % 4): (cost, ((rank, i % 4),))
                           for i, (cost, rank) in enumerate(zip(part["costs"], part["ranks"])) if cost is not None})
                     for part in summaries]
            state = BEGIN
            for part, (_, after) in zip(summaries, least_audit(steps, BEGIN, _ENDS)):
                ids.append(conv_id), parts.append(part["part"]), firsts.append(state), lasts.append(after)
                state = after
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, batch.schema.field("conv_id").type), pa.array(parts, pa.int64()),
             pa.array(firsts, pa.int32()), pa.array(lasts, pa.int32())], ["conv_id", "part", "first", "last"])


def _edited(costs: Costs):
    """Task code that gives every message of a part its edit, and the insertions between them."""
    price = {"K": 0, "R": costs.rerole, "D": costs.delete, "I": costs.insert}
    names = ["place", "step", "letter", "edit", "new_role", "cost"]
    kinds = [pa.int64(), pa.int32(), pa.string(), pa.string(), pa.string(), pa.int64()]

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for letters, place, state, last in zip(*(batch[c].to_pylist() for c in
                                                     ("letters", "place", "first", "last"))):
                lasts = _ENDS if last is None else (last,)
                at, step = 0, 0
                for initial in audit(letters, state, lasts, costs):
                    letter = letters[at]
                    if initial == "I":
                        state = _NEXT[state]
                        # Insertions at the end follow the last message.
                        rows.append((place + at - (letter == END), step + 2 * (letter == END), None, "I",
                                     _ROLES[state], costs.insert))
                        step += 1
                        continue
                    role, cost = None, price[initial]
                    if initial != "D":
                        cost += costs.truncated if letter.isupper() else 0
                        state = _NEXT[state] if initial == "R" else _kept(state, letter)
                        role = _ROLES[state] if initial == "R" else None
                    rows.append((place + at, step, letter, initial, role, cost))
                    at, step = at + 1, 0
                if len(rows) >= BATCH_ROWS:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                    rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
    return edit


def _lettered(stored: DataFrame) -> DataFrame:
    """conv_id, place and the letter of each message."""
    bare = F.rtrim("text", F.lit(SPACE))
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    letter = F.when(bare == "", "b").when(F.substring(bare, -1, 1).isin(".", "!", "?"), known).otherwise(F.upper(known))
    rows = stored.select("conv_id", "place", letter.alias("letter"), "said")
    repeated = (rows.where("letter != 'b'").groupBy("said").agg(F.min("place").alias("original"), F.count("*").alias("n"))
                .where("n > 1").select(F.col("said").alias("said_twice"), "original"))
    return (rows.join(repeated, (F.col("said") == F.col("said_twice")) & (F.col("place") > F.col("original")), "left")
            .select("conv_id", "place", F.when((F.col("letter") != "b") & F.col("original").isNotNull(), "d")
                    .otherwise(F.col("letter")).alias("letter")))


def _parts(lettered: DataFrame) -> DataFrame:
    """The messages of each conversation in each stored part as one string; the last part has END."""
    parts = written(lettered.groupBy("conv_id", F.shiftright("place", 33).alias("part"))
                    .agg(F.min("place").alias("place"),
                         F.array_sort(F.collect_list(F.struct("place", "letter"))).alias("messages"))
                    .select("conv_id", "part", "place", F.array_join("messages.letter", "").alias("letters")),
                    "conversation-parts")
    split = (parts.groupBy(F.col("conv_id").alias("split_id")).agg(F.max("part").alias("last_part"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    return (parts.join(split, F.col("conv_id").eqNullSafe(F.col("split_id"))
                       & F.col("last_part").isNotNull(), "left")
            .select("conv_id", "part", "place", F.col("last_part").isNotNull().alias("split"),
                    F.when(F.col("part") < F.col("last_part"), F.col("letters"))
                    .otherwise(F.concat("letters", F.lit(END))).alias("letters")))


def repair_conversations(messages: DataFrame, costs: Costs = Costs(), parts: int | None = None) -> DataFrame:
    """One row per message and per insertion, in order of place and step.

    ``messages`` has conv_id, turn, role and text.  The result adds ``fault`` (blank,
    duplicate, truncated or null), ``edit`` (K, R, D or I), ``cost`` and ``new_role``, which is
    null for deleted messages.  An insertion has an empty text and no turn or role.
    ``parts`` is the number of stored parts, by default that of shuffle partitions.
    """
    rows = messages.select("conv_id", F.col("turn").cast("long").alias("turn"),
                           *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = rows.withColumn("said", F.unhex(F.sha2(F.concat_ws(
        ":", F.coalesce(F.col("conv_id").cast("string"), F.lit("")), F.length("role"), "role", "text"), 256)))
    order = ["conv_id", "turn", "role", "said"]
    stored = written((rows.repartitionByRange(parts, *order) if parts else rows.repartitionByRange(*order))
                     .sortWithinPartitions(*order)
                     .withColumn("place", F.monotonically_increasing_id()), "messages")
    found = written(_parts(_lettered(stored)), "conversation-parts")
    borders = (found.where("split").select("conv_id", "part", "letters")
               .mapInArrow(_summaries(costs), f"conv_id {stored.schema['conv_id'].dataType.simpleString()}, "
                                              "part long, costs array<long>, ranks array<long>")
               .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("part", "costs", "ranks"))).alias("parts"))
               .mapInArrow(_borders, f"conv_id {stored.schema['conv_id'].dataType.simpleString()}, "
                                     "part long, first int, last int")
               .select(F.col("conv_id").alias("split_id"), F.col("part").alias("split_part"), "first", "last"))
    edits = (found.join(borders, F.col("conv_id").eqNullSafe(F.col("split_id")) & (F.col("part") == F.col("split_part")),
                        "left")
             .select("letters", "place", F.coalesce("first", F.lit(BEGIN)).alias("first"), "last")
             .mapInArrow(_edited(costs), "at long, step int, letter string, edit string, new_role string, cost long"))
    inserted = F.col("edit") == "I"
    fault = F.create_map(*[F.lit(x) for pair in _FAULTS.items() for x in pair])
    return (stored.join(edits, F.col("place") == F.col("at"))
            .select("conv_id", "place", "step", F.when(~inserted, F.col("turn")).alias("turn"),
                    F.when(~inserted, F.col("role")).alias("role"),
                    F.when(inserted, "").otherwise(F.col("text")).alias("text"),
                    F.try_element_at(fault, F.col("letter")).alias("fault"), "edit", "cost",
                    F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("new_role")).alias("new_role")))


class _Report:
    """Counts over one conversation, message by message."""

    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def __init__(self, conv_id):
        self.conv_id, self.faults = conv_id, dict.fromkeys(self.names[2:5], 0)
        self.first = self.last = self.before = None
        self.turns = self.illegal = self.cost = 0
        self.edits: list[str] = []
        self.digest, self.joint = hashlib.sha256(), b""

    def add(self, turn, role, text, fault, edit, cost, new_role) -> None:
        self.edits.append(edit)
        self.cost += cost
        if edit != "I":
            if fault:
                self.faults[fault] += 1
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.turns = turn, self.turns + 1
            self.illegal += self.before is not None and self.before + role[:1] not in ("su", "ua", "au")
            self.before = role[:1]
        if edit != "D":
            self.digest.update(self.joint + f"{new_role}:{text}".encode("utf-8", "surrogatepass"))
            self.joint = b"\n"

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits),
                self.digest.hexdigest())


def _reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reports of conversations whose messages come in order, also across batches."""
    kind, open_ = None, None

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], _Report.names)
    for batch in batches:
        kind, done = batch.schema.field("conv_id").type, []
        for conv_id, *message in zip(*(column.to_pylist() for column in batch.columns)):
            if open_ is None or conv_id != open_.conv_id:
                done += [open_.row()] if open_ else []
                open_ = _Report(conv_id)
            open_.add(*message)
        if done:
            yield batch_of(done)
    if open_:
        yield batch_of([open_.row()])


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_conversations`.

    gaps counts missing turn numbers, illegal the neighbours whose roles may not follow each
    other.  repaired_sha256 is of the repaired ``role:text`` lines.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()
    return (repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
            .select("conv_id", "turn", "role", "text", "fault", "edit", "cost", "new_role")
            .mapInArrow(_reported, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, "
                                   "illegal long, cost long, audit string, repaired_sha256 string"))
