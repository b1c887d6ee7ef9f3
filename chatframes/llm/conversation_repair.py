"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation may open with a system turn, and then user and assistant take
turns, the assistant last. The cheapest edits that get there are found by iterative
deepening: depth-first search in alphabetical order of the edits, under a cost bound
that rises until a path is found. States that failed under the bound are
remembered. The first path found is therefore the cheapest, and of several the first by alphabet.

Long conversations are searched in short blocks, once for each pair of roles at a
block's ends, and the blocks' paths are joined in pairs. So the work grows with the
number of turns, and only one letter for each turn is ever held at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
BLOCK_TURNS = 8
_LETTERS_JOINED = 4096

# Where a conversation stands: at its start, or after a turn of the system, user or assistant.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
_AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}

Path = tuple[int, str]  # cost and edits


def due_role(state: int) -> str:
    """Whose turn it is, for edits that choose a role."""
    return "assistant" if state == USER else "user"


def state_after(state: int, edit: str, role: str) -> int:
    """Where the conversation stands after an edit of a turn with this role."""
    if edit == DELETE:
        return state
    return _AFTER[state, role[:1] if edit == KEEP else due_role(state)[0]]


@lru_cache(maxsize=200_000)
def cheapest_edits(turns: str, start: int, goal: int) -> Path | None:
    """The cheapest edits that lead from ``start`` to ``goal``, or None.

    Each turn is a letter: the initial of its role (``o`` for any other role),
    as a capital if the text is cut off, or ``x`` if the turn has to go.
    """
    # The least that the turns from each place on can cost.
    ahead = [0]
    for turn in reversed(turns):
        ahead.append(ahead[-1] + (DELETE_COST if turn == "x" else TRUNCATED_COST if turn.isupper() else 0))
    ahead.reverse()
    bound, most = ahead[0], DELETE_COST * len(turns) + TRUNCATED_COST * len(turns) + 2 * INSERT_COST

    def search(at: int, state: int, cost: int) -> str | None:
        nonlocal next_bound
        if state > goal < USER:  # no turn leads back to the start or to a system turn
            return None
        if cost + ahead[at] > bound:
            next_bound = min(next_bound, cost + ahead[at])
            return None
        if at == len(turns) and state == goal:
            return ""
        if failed.get((at, state), most + 1) <= cost:
            return None
        due = _AFTER[state, due_role(state)[0]]
        steps = [(INSERT, at, due, INSERT_COST)]
        if at < len(turns):
            turn = turns[at]
            steps.insert(0, (DELETE, at + 1, state, DELETE_COST))
            if turn != "x":
                extra = TRUNCATED_COST if turn.isupper() else 0
                if (state, turn.lower()) in _AFTER:
                    steps.append((KEEP, at + 1, _AFTER[state, turn.lower()], extra))
                steps.append((REROLE, at + 1, due, REROLE_COST + extra))
        for edit, *place, price in steps:
            rest = search(*place, cost + price)
            if rest is not None:
                return edit + rest
        failed[at, state] = cost
        return None

    while bound <= most:
        failed: dict[tuple[int, int], int] = {}
        next_bound = most + 1
        found = search(0, start, 0)
        if found is not None:
            return bound, found
        bound = next_bound
    return None


def _paths(turns: str) -> dict[tuple[int, int], Path]:
    """The cheapest edits of a run of turns for each state before and after it."""
    if len(turns) <= BLOCK_TURNS:
        found = {(a, b): cheapest_edits(turns, a, b) for a in STATES for b in STATES}
        return {ends: path for ends, path in found.items() if path}
    middle = len(turns) // 2 // BLOCK_TURNS * BLOCK_TURNS or BLOCK_TURNS
    left, right = _paths(turns[:middle]), _paths(turns[middle:])
    best: dict[tuple[int, int], Path] = {}
    for (a, between), (cost, edits) in left.items():
        for b in STATES:
            if rest := right.get((between, b)):
                path = cost + rest[0], edits + rest[1]
                best[a, b] = min(best.get((a, b), path), path)
    return best


def audit(turns: str) -> Path:
    """Cost and edits of the cheapest repair of a whole conversation."""
    if len(turns) <= BLOCK_TURNS:
        return min(p for p in (cheapest_edits(turns, START, end) for end in (START, ASSISTANT)) if p)
    paths = _paths(turns)
    return min(paths[START, end] for end in (START, ASSISTANT) if (START, end) in paths)


def _text(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(" "))


def _order(turns: DataFrame) -> DataFrame:
    """Roles and texts without nulls, and ``tie``, which orders the rows of one turn."""
    rows = turns.select("conv_id", "turn", _text("role").alias("role"), _text("text").alias("text"))
    return rows.withColumn("tie", F.xxhash64("role", "text"))


def repair_audits(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that mend it.

    ``turns`` has conv_id, turn, role and text. Returns conv_id; gaps (missing turn
    numbers); the numbers of blank, duplicate and truncated turns, each turn counted
    for its first fault only; illegal (neighbouring turns whose roles don't follow
    each other); cost; and audit, one letter for each edit.

    Turns go by number, those without one first; several with one number go in
    a fixed order of their own. A null role or text counts as one space, and rows
    without a conv_id as one conversation. Repeated rows are duplicates. Other columns are
    ignored, and an empty table gives an empty one.
    """
    end = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    narrow = _order(turns).select(
        "conv_id", "turn", "tie", F.xxhash64(F.lit(1), "text", "role").alias("tie2"), F.substring("role", 1, 1).alias("initial"),
        (end == "").alias("is_blank"), (~F.substring(end, -1, 1).isin(".", "!", "?")).alias("is_cut"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "tie", "tie2")
    placed = narrow.select(
        "*", F.row_number().over(in_order).alias("place"),
        F.concat(F.lag("initial").over(in_order), "initial").alias("roles"), F.lag("turn").over(in_order).alias("last_turn"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "tie", "tie2").orderBy("place")) > 1
    fault = F.when(F.col("is_blank"), "blank").when(seen, "duplicate").when(F.col("is_cut"), "truncated")
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    judged = placed.withColumn("fault", fault).withColumn("letter", F.when(
        F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(role)).otherwise(role))

    def joined(place: str, letters: str) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(place, letters))), lambda x: x[letters]), "")

    parts = judged.groupBy("conv_id", F.floor(F.col("place") / _LETTERS_JOINED).alias("part")).agg(
        joined("place", "letter").alias("letters"), F.min("turn").alias("first"), F.max("turn").alias("last"),
        F.count_if(F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("last_turn"))).alias("numbers"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if(~F.col("roles").isin("su", "ua", "au")).alias("illegal"))
    counts = ["blank", "duplicate", "truncated", "illegal"]
    whole = parts.groupBy("conv_id").agg(
        joined("part", "letters").alias("letters"),
        F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("numbers"), F.lit(0)).cast("long").alias("gaps"),
        *[F.sum(c).alias(c) for c in counts])
    kind = turns.schema["conv_id"].dataType.simpleString()
    known = [f"{c} long" for c in ("gaps", *counts)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [audit(letters) for letters in batch["letters"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("conv_id", "gaps", *counts)), pa.array([c for c, _ in found], pa.int64()),
                 pa.array([e for _, e in found], pa.string())], names=["conv_id", "gaps", *counts, "cost", "audit"])

    return whole.mapInArrow(run, ", ".join([f"conv_id {kind}", *known, "cost long", "audit string"]))


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's edits, which come as the text of its first row."""
    edits, at, state, place = "", 0, START, 0
    for batch in batches:
        out = []

        def insert_due(conversation) -> None:
            nonlocal at, state, place
            while edits[at:at + 1] == INSERT:
                out.append((conversation, place, due_role(state), ""))
                state, at, place = state_after(state, INSERT, ""), at + 1, place + 1

        for conversation, is_turn, role, text in zip(*(c.to_pylist() for c in (batch[n] for n in (
                "conv_id", "is_turn", "role", "text")))):
            if not is_turn:
                edits, at, state, place = text, 0, START, 0
            else:
                edit = edits[at]
                if edit != DELETE:
                    out.append((conversation, place, role if edit == KEEP else due_role(state), text))
                    place += 1
                state, at = state_after(state, edit, role), at + 1
            insert_due(conversation)
        columns = list(zip(*out)) or [[]] * 4
        kinds = [batch["conv_id"].type, pa.int64(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         names=["conv_id", "place", "role", "text"])


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns after the edits of ``audits``: conv_id, place, role and text.

    Each conversation lies in one partition, in order of ``place``. It passes through its
    task as a stream, so its length isn't bound by memory. A conversation of which
    nothing is left has no rows.
    """
    rows = _order(turns).select("*", F.xxhash64(F.lit(1), "text", "role").alias("tie2"), F.lit(True).alias("is_turn"))
    first = audits.select("conv_id", F.col("audit").alias("text"), F.lit(False).alias("is_turn"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return (rows.unionByName(first, allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", "is_turn", F.col("turn").asc_nulls_first(), "tie", "tie2")
            .select("conv_id", "is_turn", "role", "text")
            .mapInArrow(_edited, f"conv_id {kind}, place long, role string, text string"))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of the lines ``role:text`` of each conversation that ``repaired_turns`` gave."""
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, digest = None, None
        for batch in batches:
            done = []
            for conv_id, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    if digest:
                        done.append((conversation, digest.hexdigest()))
                    conversation, digest = conv_id, hashlib.sha256()
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield digest_rows(done, batch["conv_id"].type)
        if digest:
            yield digest_rows([(conversation, digest.hexdigest())], batch["conv_id"].type)

    def digest_rows(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([i for i, _ in rows], id_type), pa.array([d for _, d in rows], pa.string())],
            names=["conv_id", "repaired_sha256"])

    return repaired.mapInArrow(run, f"conv_id {kind}, repaired_sha256 string")
