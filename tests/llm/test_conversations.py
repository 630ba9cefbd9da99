"""Conversation repair against a search through all repairs. All turns are made up for these tests."""

import hashlib
import heapq
import random

from strata.llm import conversations

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
FORCED = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def searched(turns):
    """(blank, duplicate, truncated, cost, audit, lines) of turns in order, by expanding repairs cheapest first."""
    seen, faults = set(), []
    for role, text in turns:
        visible = text.strip(" \t\n\x0b\x0c\r")
        faults.append("b" if not visible else "d" if (role, text) in seen else "t" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, best = [(0, "", 0, "", ())], None
    while heap:
        cost, audit, i, state, lines = heapq.heappop(heap)
        if best:
            break  # the heap gives equally dear repairs in the order of their audits
        if i == len(turns) and state in ("", "a"):
            best = cost, audit, lines
            continue
        role = FORCED[state]
        heapq.heappush(heap, (cost + 2, audit + "I", i, role[0], (*lines, role + ":")))
        if i < len(turns):
            late = faults[i] == "t"
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, state, lines))
            if faults[i] not in ("b", "d"):
                own, text = turns[i]
                if own[:1] and own[:1] in FOLLOWS[state]:
                    heapq.heappush(heap, (cost + late, audit + "K", i + 1, own[0], (*lines, f"{own}:{text}")))
                heapq.heappush(heap, (cost + 2 + late, audit + "R", i + 1, role[0], (*lines, f"{role}:{text}")))
    return *(faults.count(f) for f in "bdt"), *best


def made_up():
    draw = random.Random(4)
    for conversation in range(120):
        for turn in range(draw.randrange(1, 9)):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            yield conversation, turn, role, draw.choice(["Yes.", "Why?", "so then", " \n", "", None, "End. ", f"Number {turn}."])


def test_repairs_match_a_search_through_all_of_them(spark):
    rows = list(made_up()) + [(None, 0, "user", "No conversation."), (500, None, "user", "A."), (500, 7, "assistant", "B."), (500, 9, "user", "B.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    found = conversations.repairs(turns)
    got = {r.conv_id: r for r in conversations.repaired_digests(turns, found).collect()}
    mended = {}
    for r in sorted(conversations.apply_repairs(turns, found).collect(), key=lambda r: r.place):
        mended.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    texts = {}
    for c, t, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        texts.setdefault(c, []).append((" " if role is None else role, " " if text is None else text))
    assert set(got) == set(texts)
    for c, own in texts.items():
        blank, duplicate, truncated, cost, audit, lines = searched(own)
        r = got[c]
        assert (r.blank, r.duplicate, r.truncated, r.cost, r.audit) == (blank, duplicate, truncated, cost, audit)
        assert r.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert mended.get(c, []) == list(lines)
    assert got[500].gaps == 1 and got[500].illegal == 0


def test_lost_turns_long_conversations_and_empty_tables(spark):
    schema = "conv_id long, turn long, role string, text string, lost boolean"
    long = [(1, i, ("user", "assistant")[i % 2], f"{i}.", False) for i in range(30_001)]
    turns = spark.createDataFrame(long + [(2, 0, "user", "Gone.", True), (3, 0, "user", "Hi!", None)], schema)
    got = {r.conv_id: r for r in conversations.repaired_digests(turns, conversations.repairs(turns)).collect()}
    assert got[1].cost == 2 and got[1].audit == "K" * 30_001 + "I"
    assert (got[2].cost, got[2].audit, got[2].repaired_sha256) == (0, "", hashlib.sha256().hexdigest())
    assert got[3].audit == "KI"
    none = turns.limit(0)
    assert conversations.repaired_digests(none, conversations.repairs(none)).count() == 0
