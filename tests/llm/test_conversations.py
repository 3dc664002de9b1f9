"""Conversation repair on small made-up conversations, compared with brute force."""

import hashlib
import heapq
import random
import re

import pytest

from nightjar.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, letters string, place string"
FINAL = re.compile(r"(s?(ua)+)?")


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        solid = text.strip(" \t\n\x0b\x0c\r")
        found.append("blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(turns):
    """The cheapest edits by uniform-cost search over all of them: cost, edits and repaired turns."""
    marked, limit = faults(turns), 2 * len(turns) + 3
    waiting, done = [(0, "", 0, "", ())], set()
    while waiting:
        cost, edits, at, roles, kept = heapq.heappop(waiting)
        if at == len(turns) and FINAL.fullmatch(roles):
            return cost, edits, kept
        if (edits, at, roles) in done or len(edits) > limit:
            continue
        done.add((edits, at, roles))
        ways = [(2, "I", 0, r, "") for r in ("user", "assistant")]
        if at < len(turns):
            role, text = turns[at]
            ways.append((3, "D", 1, None, None))
            if marked[at] not in ("blank", "duplicate"):
                extra = marked[at] == "truncated"
                ways += [(extra, "K", 1, role, text), *((2 + extra, "R", 1, r, text) for r in ("user", "assistant"))]
        for more, letter, step, role, text in ways:
            now = roles + (role[:1] if role is not None else "")
            if role != "" and re.fullmatch(r"s?(ua)*u?", now):
                heapq.heappush(waiting, (cost + more, edits + letter, at + step, now, kept if role is None else (*kept, (role, text))))


@pytest.mark.parametrize("block", [4096, 2])
def test_repair_is_the_cheapest(spark, block):
    draw = random.Random(8)
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool", ""], ["Yes.", "No!", "half", " \t", "", "Why?", "So\n", "Well. "]
    made = {n: sorted((t, draw.choice(roles), draw.choice(texts)) for t in draw.choices([0, 1, 2, 4, 5], k=draw.randint(1, 5))) for n in range(120)}
    rows = [(n, t, r, x, "z", "z") for n, turns in made.items() for t, r, x in turns]
    draw.shuffle(rows)
    repaired = conversations.repair(spark.createDataFrame(rows, SCHEMA).repartition(3), block)
    hashes = {r.conv_id: r.sha256 for r in conversations.digests(repaired.turns).collect()}
    report = {r.conv_id: r for r in repaired.report.collect()}
    assert set(report) == set(made)
    for n, turns in made.items():
        plain, found = [(r, x) for _, r, x in turns], report[n]
        cost, edits, kept = cheapest(plain)
        assert (found.cost, found.audit) == (cost, edits), (plain, found)
        lines = "\n".join(f"{r}:{x}" for r, x in kept)
        assert hashes.get(n) == (hashlib.sha256(lines.encode()).hexdigest() if kept else None)
        assert [found.blank, found.duplicate, found.truncated] == [faults(plain).count(f) for f in ("blank", "duplicate", "truncated")]
        pairs = [a[:1] + b[:1] for (a, _), (b, _) in zip(plain, plain[1:])]
        assert found.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        numbers = {t for t, _, _ in turns}
        assert found.gaps == max(numbers) - min(numbers) + 1 - len(numbers)


def test_blocks_settle_to_the_same_edits(spark):
    # One long made-up conversation, with faults all over it.
    draw = random.Random(9)
    rows = [(1, n, draw.choice(["user", "assistant"]), f"text {n}" + draw.choice([".", ""]), None, None) for n in range(3000)]
    frame = spark.createDataFrame(rows, SCHEMA)
    whole, parted = (conversations.repair(frame, size).report.collect() for size in (1 << 40, 16))
    assert whole == parted and whole[0].cost > 0


def test_odd_conversations(spark):
    # Made-up turns without a number, a role, a text or a conversation, and copies.
    rows = [(1, None, "user", "Hi.", None, None), (1, None, None, None, None, None), (None, 3, "user", "Hi.", None, None),
            (None, 9, "assistant", "Ho.", None, None), (2, 5, "user", "x. " * 50_000, None, None)] + [(3, 1, "user", "Same.", None, None)] * 40
    frame = spark.createDataFrame(rows, SCHEMA)
    found = {r.conv_id: r[1:] for r in conversations.repair(frame, 8).report.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert found == {1: (0, 1, 0, 0, 1, 5, "DKI"), None: (5, 0, 0, 0, 0, 0, "KK"), 2: (0, 0, 0, 0, 0, 2, "KI"),
                     3: (0, 0, 39, 0, 39, 119, "K" + "D" * 39 + "I")}
    empty = conversations.repair(frame.limit(0))
    assert empty.report.count() == empty.turns.count() == conversations.digests(empty.turns).count() == 0
