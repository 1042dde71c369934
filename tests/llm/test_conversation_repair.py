"""Repaired conversations against a search through every edit."""

import hashlib
import heapq
import random

import pytest

from lendwise.llm.conversation_repair import Costs, repair_conversations, repair_report

SPACE = " \t\n\x0b\x0c\r"
SCHEMA = "conv_id long, turn long, role string, text string, place string, letter int"


def search(rows, costs):
    """The cheapest edits, then the ASCII-least ones, by trying all in order of (cost, audit)."""
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.rstrip(SPACE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen
                      else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, roles, kept = heapq.heappop(heap)
        state = (at, roles[-1:], len(roles) > 0)
        if at == len(rows) and (not roles or roles[-1] == "a"):
            return cost, audit, "\n".join(f"{r}:{t}" for r, t in kept), faults
        if state in done:
            continue
        done.add(state)
        after = "assistant" if roles[-1:] == "u" else "user"
        heapq.heappush(heap, (cost + costs.insert, audit + "I", at, roles + after[0], (*kept, (after, ""))))
        if at == len(rows):
            continue
        _, role, text = rows[at]
        heapq.heappush(heap, (cost + costs.delete, audit + "D", at + 1, roles, kept))
        if faults[at] in ("blank", "duplicate"):
            continue
        extra = costs.truncated if faults[at] else 0
        heapq.heappush(heap, (cost + extra + costs.rerole, audit + "R", at + 1, roles + after[0], (*kept, (after, text))))
        if role[:1] == after[0] or (role[:1] == "s" and not roles):
            heapq.heappush(heap, (cost + extra, audit + "K", at + 1, roles + role[0], (*kept, (role, text))))
    raise AssertionError


def report(conv_id, rows, costs):
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda m: (m[0] is not None, m[0] or 0, m[1], hashlib.sha256(
                      f"{conv_id}:{len(m[1])}:{m[1]}:{m[2]}".encode()).digest()))
    cost, audit, text, faults = search(rows, costs)
    turns = {t for t, _, _ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (conv_id, max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256(text.encode()).hexdigest())


# These chat turns are made up for this test.
def made_up(seed):
    rng = random.Random(seed)
    talks = {}
    for conv_id in range(150):
        talks[conv_id] = [(rng.choice([None, *range(12)]) if conv_id % 3 else t,
                           rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None, ""]),
                           rng.choice(["Yes.", "No!", "", None, " \t", "And then", "Why? ", "x. ", "é.", f"{t}."]))
                          for t in range(rng.randrange(1, 14))]
    talks[500] = [(t, rng.choice(["user", "assistant"]), f"{t} {rng.choice(['.', ''])}") for t in range(400)]
    talks[501] = [(t, "user" if t % 2 else "assistant", "same.") for t in range(200)]
    return talks


@pytest.mark.parametrize("parts,costs", [(None, Costs()), (40, Costs()), (40, Costs(3, 4, 1, 2)), (7, Costs(2, 9, 2, 0))])
def test_repairs_match_a_full_search(spark, parts, costs):
    talks = made_up(parts or 0)
    rows = [(i, t, r, x, "p", 1) for i, talk in talks.items() for t, r, x in talk]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = {r.conv_id: tuple(r) for r in repair_report(repair_conversations(frame, costs, parts)).collect()}
    want = {i: report(i, talk, costs) for i, talk in talks.items()}
    assert {i for i in want if got[i] != want[i]} == set() and len(got) == len(want)


def test_no_messages(spark):
    assert repair_report(repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
