"""Repairs conversations so that they open with an optional system turn and then alternate between user and assistant.

Every turn is kept, given another role or deleted, and turns without text may be inserted. Blank
and repeated turns must go; a turn whose text breaks off may stay at a cost. Among the cheapest
repairs the one whose audit, the initials of its edits in order, comes first in ASCII order is taken.

A conversation is a graph of nodes (turns read so far, state), with an arc for each edit. A dynamic
program over the costs, from the last turn to the first, leaves the arcs of the cheapest repairs.
These are ranked by the first 1, 2, 4, ... letters of the audits that they begin, each rank from
two ranks of half the length, and the same doubled pointers then read off the least path. All
conversations of a batch share one graph in numpy.

Texts stay out of that: it sees some bytes for each turn. The repaired texts are made afterwards in a
second pass over the sorted turns, one after another, so a conversation's texts are never held together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.workers import tidy

SPACES = " \t\n\x0b\x0c\r"
DELETE, INSERT, KEEP, REROLE = b"DIKR"
INSERT_COST, REROLE_COST, DELETE_COST, TRUNCATED_COST = 2, 2, 3, 1
# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
NEXT_STATE = np.array([2, 2, 3, 2])  # after the only user or assistant turn that may follow
INITIALS = "sua"
ROLES = ("", "system", "user", "assistant")  # by the state after the turn
ALLOWED = np.array([[1, 2, -1], [-1, 2, -1], [-1, -1, 3], [-1, 2, -1]])  # state after a kept s, u or a
NEVER = np.int64(1) << 40
BATCH_TURNS = 20_000
FAULTS = ("blank", "duplicate", "truncated")

REPAIRS = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _readable(turns: DataFrame) -> DataFrame:
    """Turns with one space in place of missing roles and texts, and whether a turn is lost."""
    lost = F.coalesce(F.col("lost"), F.lit(False)) if "lost" in turns.columns else F.lit(False)
    return turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"), lost.alias("lost"),
    )


def _optimal_arcs(initial: np.ndarray, fault: np.ndarray, sizes: np.ndarray):
    """Costs to the end of every node, and the arcs of the cheapest repairs: (from, to, letter).

    ``initial`` is 0 to 2 for s, u and a, else 3; ``fault`` is 0 for none, else 1 + its place in
    ``FAULTS``; ``sizes`` are the turns of each conversation. Nodes are numbered 4 x place + state,
    with one place more than turns for each conversation.
    """
    n = int(sizes.sum()) + len(sizes)
    end = np.cumsum(sizes + 1) - 1  # the place after each conversation's last turn
    turn = np.ones(n, bool)
    turn[end] = False
    role, bad = np.full(n, 3), np.zeros(n, int)
    role[turn], bad[turn] = initial, fault
    kept = np.concatenate([ALLOWED, np.full((4, 1), -1)], axis=1).T[role]  # (place, state)
    kept[~turn | (bad == 1) | (bad == 2)] = -1
    extra = np.where(bad == 3, TRUNCATED_COST, 0)
    rerole_cost = np.where((bad == 1) | (bad == 2), NEVER, REROLE_COST + extra)

    cost = np.full((n, 4), NEVER)
    cost[end, 0] = cost[end, 3] = 0
    by_size = np.argsort(-sizes, kind="stable")
    ends, left = end[by_size], sizes[by_size]
    for back in range(int(sizes.max(initial=0)) + 1):
        at = ends[: np.searchsorted(-left, -back, "right")] - back
        own = cost[at]
        if back:
            after = cost[at + 1]
            stay = np.where(kept[at] >= 0, np.take_along_axis(after, kept[at].clip(0), 1) + extra[at, None], NEVER)
            own = np.minimum(np.minimum(stay, after + DELETE_COST), after[:, NEXT_STATE] + rerole_cost[at, None])
        for _ in range(2):  # two turns may be inserted in a row
            own = np.minimum(own, own[:, NEXT_STATE] + INSERT_COST)
        cost[at] = own

    place, state = np.repeat(np.arange(n), 4), np.tile(np.arange(4), n)
    nodes, flat, found = 4 * place + state, cost.ravel(), []
    inside = turn[place]
    after = 4 * (place + 1)
    for letter, to, price, possible in (
        (DELETE, after + state, np.full(4 * n, DELETE_COST), inside),
        (INSERT, 4 * place + NEXT_STATE[state], np.full(4 * n, INSERT_COST), np.ones(4 * n, bool)),
        (KEEP, after + kept.ravel().clip(0), extra[place], inside & (kept.ravel() >= 0)),
        (REROLE, after + NEXT_STATE[state], rerole_cost[place], inside),
    ):
        best = possible & (flat < NEVER)
        best[best] = flat[to[best]] + price[best] == flat[best]
        found.append((nodes[best], to[best], np.full(int(best.sum()), letter)))
    start = 4 * (end - sizes)
    return flat[start], start, [np.concatenate(x) for x in zip(*found)]


def least_repairs(initial: np.ndarray, fault: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Cost and audit of the least of the cheapest repairs of every conversation."""
    costs, start, (source, target, letter) = _optimal_arcs(initial, fault, sizes)
    stop = len(source)  # stands for the end of an audit, which ranks before every letter

    def least_arc(rank: np.ndarray) -> np.ndarray:
        """The arc with the least rank from each node; ``stop`` where a repair ends."""
        best = np.full(4 * (int(sizes.sum()) + len(sizes)), stop)
        order = np.lexsort((-rank[:-1], source))
        best[source[order]] = order  # of equal nodes the last one written, with the least rank, stays
        return best

    rank = np.append(letter, 0)
    first = least_arc(rank)
    jump = np.append(first[target], stop)
    jumps, length = [jump], 1
    # Arcs from one node have different letters, so a longer audit never changes which is the least.
    while (jump != stop).any():
        rank = np.unique(rank * (int(rank.max()) + 1) + rank[jump], return_inverse=True)[1].ravel()
        jump = jump[jump]
        jumps.append(jump)
        length *= 2
    first = least_arc(rank)[start]

    # The audit's length is the number of pointers that can be followed before the end.
    at, steps = first.copy(), (first != stop).astype(np.int64)
    for k in reversed(range(len(jumps))):
        go = jumps[k][at] != stop
        at = np.where(go, jumps[k][at], at)
        steps += go * (1 << k)
    row = np.repeat(np.arange(len(start)), steps)
    step = np.arange(len(row)) - np.repeat(np.cumsum(steps) - steps, steps)
    at = first[row]
    for k, jump in enumerate(jumps):
        at = np.where(step >> k & 1, jump[at], at)
    letters = letter[at].astype(np.uint8).tobytes() if len(at) else b""
    cuts = np.append(0, np.cumsum(steps)).tolist()
    return costs, [letters[a:b] for a, b in zip(cuts, cuts[1:])]


def _whole(batches) -> Iterator[pa.Table]:
    """Joins sorted batches into tables of whole conversations with about ``BATCH_TURNS`` turns or one longer conversation."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        held.append(batch)
        if sum(map(len, held)) < BATCH_TURNS or held[0].column("conv_id")[0] == batch.column("conv_id")[-1]:
            continue
        table = pa.Table.from_batches(held)
        cut = int(np.flatnonzero(_changes(table["conv_id"].combine_chunks()))[-1])
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _changes(ids: pa.Array) -> np.ndarray:
    """Whether each id differs from the one before it; NULL equals NULL."""
    missing, values = ids.is_null().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
    out = np.ones(len(ids), bool)
    out[1:] = (values[1:] != values[:-1]) | (missing[1:] != missing[:-1])
    return out


def _repairs(batches):
    for table in _whole(batches):
        ids = table["conv_id"].combine_chunks()
        conversation = np.cumsum(_changes(ids)) - 1
        count = int(conversation[-1]) + 1
        there = ~table["lost"].to_numpy()
        of = conversation[there]
        sizes = np.bincount(of, minlength=count)
        initial, blank, broken = (table[c].to_numpy()[there] for c in ("initial", "blank", "broken"))
        # Turns with a role and text that came earlier in their conversation.
        hashes = np.array(table["content"].to_pylist(), "S32")[there]
        order = np.lexsort((np.arange(len(of)), hashes, of))
        same = np.zeros(len(of), bool)
        same[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]) & (of[order[1:]] == of[order[:-1]])
        fault = np.where(blank, 1, np.where(same, 2, np.where(broken, 3, 0)))
        next_to = of[1:] == of[:-1]
        pair = initial[:-1].astype(int) * 4 + initial[1:]
        illegal = np.bincount(of[1:][next_to & ~np.isin(pair, (0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1))], minlength=count)
        costs, audits = least_repairs(initial, fault, sizes)
        numbered = table["turn"].is_valid().to_numpy()[there]
        turns, of_turn = table["turn"].fill_null(0).to_numpy()[there][numbered], of[numbered]
        gaps = np.zeros(count, np.int64)
        if len(turns):
            # Turns are sorted within a conversation.
            new = np.append(True, (of_turn[1:] != of_turn[:-1]) | (turns[1:] != turns[:-1]))
            begin = np.flatnonzero(np.append(True, of_turn[1:] != of_turn[:-1]))
            end = np.append(begin[1:], len(turns)) - 1
            gaps[of_turn[begin]] = turns[end] - turns[begin] + 1
            gaps -= np.bincount(of_turn[new], minlength=count)
        counts = [np.bincount(of[fault == k], minlength=count) for k in (1, 2, 3)]
        yield pa.RecordBatch.from_arrays(
            [ids.filter(pa.array(_changes(ids))), *(pa.array(x.astype(np.int64)) for x in (gaps, *counts, illegal, costs)), pa.array([a.decode() for a in audits], pa.string())],
            [c.split()[0] for c in REPAIRS.split(", ")],
        )


def repairs(turns: DataFrame) -> DataFrame:
    """One row for each conversation: what is wrong with it and its least repair.

    ``turns`` has conv_id, turn, role and text, and may have a column ``lost`` that marks turns
    which are known to be missing: they count only to name their conversation. Turns are read in
    the order of their numbers, NULL first, then of role and text. NULL roles and texts count as
    one space, and rows without a conv_id form one conversation.

    Returns conv_id, gaps (turn numbers missing between the first and the last), blank, duplicate,
    truncated (turns by their first fault), illegal (neighbouring turns whose roles cannot follow
    each other), cost and audit (D for delete, I for insert, K for keep, R for another role).
    """
    rows = _readable(turns)
    last = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    initial = F.instr(F.lit(INITIALS), F.substring("role", 1, 1)) - 1
    rows = rows.withColumns({
        "initial": F.when((F.col("role") != "") & (initial >= 0), initial).otherwise(3),
        "blank": last == "", "broken": ~last.isin(".", "!", "?"),
        "content": F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")),
    })
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return rows.select("conv_id", "turn", "lost", "initial", "blank", "broken", "content").mapInArrow(tidy(_repairs), REPAIRS)


def _in_order(turns: DataFrame, found: DataFrame) -> DataFrame:
    """Each conversation's repair, followed by its turns in order."""
    rows = _readable(turns).filter("not lost").select("conv_id", "turn", "role", "text", F.lit(1).alias("kind"))
    both = found.withColumn("kind", F.lit(0)).unionByName(rows, allowMissingColumns=True)
    return both.repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "text")


def _edited(batches) -> Iterator[tuple[dict | None, tuple]]:
    """Yields (repair, ()) for each conversation, then (None, (turn, role, text, letter)) for each turn that its repair leaves."""
    audit, at, state = "", 0, 0

    def inserted():
        nonlocal at, state
        while audit[at : at + 1] == "I":
            at, state = at + 1, NEXT_STATE[state]
            yield None, (None, ROLES[state], "", "I")

    for batch in batches:
        for row in batch.to_pylist():
            yield from inserted()
            if row["kind"] == 0:
                audit, at, state = row["audit"], 0, 0
                yield row, ()
                continue
            letter, role, at = audit[at], row["role"], at + 1
            if letter == "D":
                continue
            if letter == "K":
                state = ALLOWED[state][INITIALS.index(role[0])]
            else:
                state = NEXT_STATE[state]
                role = ROLES[state]
            yield None, (row["turn"], role, row["text"], letter)
    yield from inserted()


def _records(rows: Iterator[tuple], schema: str, size: int = 1000) -> Iterator[pa.RecordBatch]:
    kinds = {"long": pa.int64(), "string": pa.string()}
    fields = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in schema.split(", "))])
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), fields)], schema=fields)


def apply_repairs(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The repaired conversations, a row for each turn.

    ``found`` is what ``repairs`` returned for the same turns. Returns conv_id, place (from 0), turn
    (NULL for inserted turns), role, text (empty for inserted turns) and edit (I, K or R).
    """
    schema = "conv_id long, place long, turn long, role string, text string, edit string"

    def repair(batches):
        def rows():
            conversation = place = None
            for start, turn in _edited(batches):
                if start:
                    conversation, place = start["conv_id"], 0
                else:
                    yield conversation, place, *turn
                    place += 1

        yield from _records(rows(), schema)

    return _in_order(turns, found).mapInArrow(tidy(repair), schema)


def repaired_digests(turns: DataFrame, found: DataFrame) -> DataFrame:
    """``found`` with repaired_sha256, the digest of each repaired conversation as lines ``role:text``.

    The lines are hashed one after another as they are read.
    """
    schema = REPAIRS + ", repaired_sha256 string"

    def digest(batches):
        def rows():
            conversation, sha, mark = None, hashlib.sha256(), ""
            names = [c.split()[0] for c in REPAIRS.split(", ")]
            for start, turn in _edited(batches):
                if start:
                    if conversation:
                        yield *conversation, sha.hexdigest()
                    conversation, sha, mark = [start[c] for c in names], hashlib.sha256(), ""
                else:
                    sha.update(f"{mark}{turn[1]}:{turn[2]}".encode())
                    mark = "\n"
            if conversation:
                yield *conversation, sha.hexdigest()

        yield from _records(rows(), schema)

    return _in_order(turns, found).mapInArrow(tidy(digest), schema)
