"""Repair of damaged chat conversations by the cheapest edits.

A sound conversation may begin with a system turn, and then user and assistant
take turns, the assistant last. Turns are kept, given another role or deleted,
and empty turns are inserted, so that the total cost is least. This is a
Viterbi search over four states: which turn came last, if any.

One conversation can be longer than a task can hold, so its turns are cut into
blocks, and all blocks are searched at once, from back to front. A block first
assumes some costs for what follows it. Where the costs that its follower finds
differ from these by more than a constant, the block is searched again; mostly
one pass settles all, because the costs of different states soon differ by the
same amounts whatever comes later. A constant does not change which edits are
cheapest. The edits are then traced from front to back along these costs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf
from pyspark.sql.pandas.types import to_arrow_type

from nightjar.llm.storage import stored

BLOCK_TURNS = 4096
WHITE_SPACE = " \t\n\u000b\f\r"

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1  # costs; keeping a turn is free
BEGIN, SYSTEM, USER, ASSISTANT = range(4)
# The only turn that may be put after each state, apart from a system turn at the beginning.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
ENDS = (0, 2 * INSERT, INSERT, 0)  # the costs of stopping in each state
UNKNOWN = (0, 0, 0, 0)
# A turn is written as one letter: its role (system, user, assistant, other) and its fault.
LETTERS = "abcdefghijklmnop"
FAULTS = ("sound", "blank", "duplicate", "truncated")
STATES_TYPE = T.ArrayType(T.IntegerType())
EDITS_TYPE = T.StructType().add("edits", T.ArrayType(T.StringType())).add("roles", T.ArrayType(T.StringType())).add("cost", T.LongType())


def _after(state: int, letter: str) -> int | None:
    """The state after a turn that is kept in ``state``, or None where it can't be kept."""
    role, fault = LETTERS.index(letter) % 4, LETTERS.index(letter) // 4
    if fault in (1, 2):
        return None
    if role == 0:
        return SYSTEM if state == BEGIN else None
    return role + 1 if role < 3 and NEXT[state] == role + 1 else None


@lru_cache(maxsize=None)
def costs_before(letter: str, costs: tuple[int, ...]) -> tuple[int, ...]:
    """The least cost from each state before a turn, given those after it.

    Costs of different states differ by little, and callers take the least one
    off, so only a few hundred different arguments occur.
    """
    fault = LETTERS.index(letter) // 4
    extra = TRUNCATED if fault == 3 else 0
    found = []
    for state in range(4):
        options = [DELETE + costs[state]]
        if fault not in (1, 2):
            options.append(REROLE + extra + costs[NEXT[state]])
        if (after := _after(state, letter)) is not None:
            options.append(extra + costs[after])
        found.append(min(options))
    for _ in range(3):
        found = [min(cost, INSERT + found[NEXT[state]]) for state, cost in enumerate(found)]
    return tuple(found)


@lru_cache(maxsize=None)
def least_edits(state: int, letter: str, costs: tuple[int, ...]) -> tuple[str, str, int, int]:
    """The edits up to and with one turn, for each edit the state that gives the
    new role or ``-``, the state after the turn and the cost.

    Of equally cheap edits, the first in the alphabet comes first.
    """
    before, edits, roles, spent = costs_before(letter, costs), "", "", 0
    extra = TRUNCATED if LETTERS.index(letter) // 4 == 3 else 0
    while True:
        if before[state] == DELETE + costs[state]:
            return edits + "D", roles + "-", state, spent + DELETE
        if before[state] == INSERT + before[NEXT[state]]:
            state, spent = NEXT[state], spent + INSERT
            edits, roles = edits + "I", roles + str(state)
            continue
        after = _after(state, letter)
        if after is not None and before[state] == extra + costs[after]:
            return edits + "K", roles + "-", after, spent + extra
        return edits + "R", roles + str(NEXT[state]), NEXT[state], spent + REROLE + extra


def relative(costs: tuple[int, ...]) -> tuple[int, ...]:
    """Costs without what they have in common."""
    least = min(costs)
    return tuple(c - least for c in costs)


def costs_within(turns: str, costs: tuple[int, ...]) -> list[tuple[int, ...]]:
    """The relative costs before each turn of a block and, last, after it."""
    found = [relative(costs)]
    for letter in reversed(turns):
        found.append(relative(costs_before(letter, found[-1])))
    return found[::-1]


def trace(turns: str, costs: tuple[int, ...], state: int, is_last: bool) -> tuple[list[str], list[str], int, int]:
    """The edits and new roles at each turn of a block that is entered in
    ``state``, the state after it and the cost. At the end of a conversation,
    missing turns are inserted behind the last one."""
    edits, roles, total = [], [], 0
    for letter, after in zip(turns, costs_within(turns, costs)[1:]):
        edit, role, state, cost = least_edits(state, letter, after)
        edits.append(edit)
        roles.append(role)
        total += cost
    while is_last and state in (SYSTEM, USER):
        state, total = NEXT[state], total + INSERT
        edits[-1] += "I"
        roles[-1] += str(state)
    return edits, roles, state, total


@pandas_udf(STATES_TYPE)
def _first_costs(turns: pd.Series, costs: pd.Series) -> pd.Series:
    return pd.Series([list(costs_within(t, tuple(c))[0]) for t, c in zip(turns, costs)], dtype="object")


@pandas_udf(STATES_TYPE)
def _exits(turns: pd.Series, costs: pd.Series, is_last: pd.Series) -> pd.Series:
    """The state after a block for each state before it."""
    rows = zip(turns, costs, is_last)
    return pd.Series([[trace(t, tuple(c), s, e)[2] for s in range(4)] for t, c, e in rows], dtype="object")


@pandas_udf(EDITS_TYPE)
def _edits(turns: pd.Series, costs: pd.Series, state: pd.Series, is_last: pd.Series) -> pd.DataFrame:
    rows = [trace(t, tuple(c), s, e) for t, c, s, e in zip(turns, costs, state, is_last)]
    found = {"edits": [r[0] for r in rows], "roles": [r[1] for r in rows], "cost": pd.Series([r[3] for r in rows], dtype="int64")}
    return pd.DataFrame(found)


def in_order(conversations: DataFrame) -> DataFrame:
    """All turns with ``place``, a number that grows by ``conv_id`` and ``turn``.

    Turns without a number come first. Turns of one number are ordered by role
    and text. A conversation may go on from one range of places to the next.
    """
    keys = ["conv_id", "turn", "role", "head", "mark", "copy"]
    text = F.coalesce("text", F.lit(""))
    turns = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    # Long texts would make the bounds of the ranges heavy; copies are told apart, so that many of them can be parted.
    marked = turns.select("*", F.left("text", F.lit(100)).alias("head"), F.xxhash64("text").alias("mark"), F.monotonically_increasing_id().alias("copy"))
    ranged = marked.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return stored(ranged.select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("place")), "turns")


def _faults(turns: DataFrame) -> DataFrame:
    """``conv_id, place, letter``: each turn's role and first fault as one letter."""
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    role = F.coalesce(F.array_position(F.array(*map(F.lit, "sua")), F.left("role", F.lit(1))), F.lit(0))
    known = turns.select(
        "conv_id", "place", "role", F.sha2("text", 256).alias("digest"), (end == "").alias("blank"),
        (~end.isin(".", "!", "?")).alias("truncated"), F.when(role == 0, 3).otherwise(role - 1).alias("kind"),
    )
    # The first of equal turns is found by its place, so that no task gets all copies of a turn.
    first = known.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), 1).when(F.col("first").isNull(), 2).when(F.col("truncated"), 3).otherwise(0)
    letter = F.substring(F.lit(LETTERS), (fault * 4 + F.col("kind") + 1).cast("int"), F.lit(1))
    return known.join(first, "place", "left").select("conv_id", "place", letter.alias("letter"))


def _blocks(faults: DataFrame, size: int) -> DataFrame:
    """The letters of at most ``size`` neighbouring turns of a conversation in one row."""
    block = F.floor(F.col("place") / size).alias("block")
    gathered = faults.groupBy("conv_id", block).agg(F.array_sort(F.collect_list(F.struct("place", "letter"))).alias("turns"))
    by_block = Window.partitionBy("conv_id").orderBy("block")
    letters = F.array_join(F.col("turns.letter"), "")
    return gathered.select(
        "conv_id", F.col("turns")[0]["place"].alias("start"), F.col("turns.place").alias("places"), letters.alias("letters"),
        F.lead("block").over(by_block).isNull().alias("is_last"), F.lag("block").over(by_block).isNull().alias("is_first"),
        F.lag(F.right(letters, F.lit(1)), 1, "").over(by_block).alias("letter_before"),
    )


def _costs(costs: tuple[int, ...]) -> Column:
    return F.array(*map(F.lit, costs))


def _settled(blocks: DataFrame) -> DataFrame:
    """``start, costs, state``: for each block of the longer conversations the
    costs after it, but for a constant, and the state before it."""
    by_block = Window.partitionBy("conv_id").orderBy("start")
    least = lambda costs: F.transform(costs, lambda c: c - F.array_min(costs))
    assumed = F.when(F.col("is_last"), _costs(ENDS)).otherwise(_costs(UNKNOWN))
    tried = blocks.select("conv_id", "start", "letters", "is_last", assumed.alias("costs"))
    tried = stored(tried.withColumn("first_costs", _first_costs("letters", "costs")), "costs")
    while True:
        follows = F.when(F.col("is_last"), F.col("costs")).otherwise(F.lead("first_costs").over(by_block))
        compared = tried.withColumn("found", follows)
        wrong = least(F.col("found")) != least(F.col("costs"))
        if compared.where(wrong).isEmpty():
            break
        again = compared.where(wrong).withColumn("costs", F.col("found")).withColumn("first_costs", _first_costs("letters", "costs"))
        tried = stored(compared.where(~wrong).unionByName(again).drop("found"), "costs")
    exits = tried.select("conv_id", F.struct("start", "costs", _exits("letters", "costs", "is_last").alias("exits")).alias("b"))
    # One small entry for each block: the states before blocks follow from one another.
    chained = exits.groupBy("conv_id").agg(F.array_sort(F.collect_list("b")).alias("b"))
    states = chained.select("b", _entries(F.col("b.exits")).alias("state"))
    return states.select(F.inline(F.arrays_zip(F.col("b.start"), F.col("b.costs"), F.col("state"))))


@pandas_udf(STATES_TYPE)
def _entries(exits: pd.Series) -> pd.Series:
    """The state before each block, from the states after the blocks before it."""
    found = []
    for blocks in exits:
        states = [BEGIN]
        for after in blocks[:-1]:
            states.append(int(after[states[-1]]))
        found.append(states)
    return pd.Series(found, dtype="object")


class Repair:
    """``turns``: the repaired conversations, ``conv_id, place, part, edit, role,
    text``, in the order of ``place`` and ``part``; deleted turns are missing.
    ``report``: one row for each conversation, see :func:`repair`."""

    def __init__(self, turns: DataFrame, report: DataFrame):
        self.turns, self.report = turns, report


def _illegal(letters: str, before: str) -> Column:
    """How many neighbouring turns have roles that can't follow each other."""
    role = lambda letter: F.pmod(F.ascii(letter) - F.lit(ord(LETTERS[0])), F.lit(4))
    pairs = F.concat(F.col(before), F.col(letters))
    wrong = lambda n: ~F.concat(role(F.substring(pairs, n, F.lit(1))), role(F.substring(pairs, n + 1, F.lit(1)))).isin("01", "12", "21")
    return F.when(F.length(pairs) > 1, F.size(F.filter(F.sequence(F.lit(1), F.length(pairs) - 1), wrong))).otherwise(0)


def repair(conversations: DataFrame, block_turns: int = BLOCK_TURNS) -> Repair:
    """Find faults in conversations and repair them by the cheapest edits.

    ``conversations`` has ``conv_id, turn, role, text``; other columns are not
    read. A turn's first fault counts: blank (no character but white space),
    duplicate (an earlier turn has this role and text) or truncated (the last
    character ends no sentence). Blank and duplicate turns must go.

    The report has, for each ``conv_id``: ``gaps`` (missing numbers between the
    first and last ``turn``), ``blank``, ``duplicate``, ``truncated``,
    ``illegal`` (neighbours whose roles can't follow each other), ``cost`` and
    ``audit``, the edits in order: Delete, Insert, Keep, Rerole. Of equally cheap
    edits, those first in the alphabet are taken.

    Null roles and texts count as empty, and turns with a null ``conv_id`` are
    one conversation. An empty table gives empty results.
    """
    turns = in_order(conversations)
    blocks = stored(_blocks(_faults(turns), block_turns), "blocks")
    whole = F.col("is_first") & F.col("is_last")
    parted = blocks.where(~whole)
    started = blocks.where(whole).withColumn("costs", _costs(ENDS)).withColumn("state", F.lit(BEGIN))
    if not parted.isEmpty():
        started = started.unionByName(parted.join(_settled(parted), "start"))
    traced = stored(started.withColumn("traced", _edits("letters", "costs", "state", "is_last")), "edits")

    count = lambda fault: F.length(F.regexp_replace("letters", f"[^{LETTERS[4 * fault : 4 * fault + 4]}]", ""))
    piece = F.struct("start", F.array_join("traced.edits", "").alias("edits"))
    sums = {FAULTS[n]: count(n) for n in (1, 2, 3)} | {"illegal": _illegal("letters", "letter_before"), "cost": F.col("traced.cost")}
    summed = traced.groupBy("conv_id").agg(
        *[F.sum(value).cast("long").alias(name) for name, value in sums.items()],
        F.array_join(F.array_sort(F.collect_list(piece))["edits"], "").alias("audit"),
    )
    gap = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = turns.groupBy(F.col("conv_id").alias("id")).agg(F.coalesce(gap, F.lit(0)).alias("gaps"))
    report = summed.join(gaps, F.col("conv_id").eqNullSafe(F.col("id"))).select("conv_id", "gaps", *sums, "audit")
    return Repair(_repaired(turns, traced), report)


def _repaired(turns: DataFrame, traced: DataFrame) -> DataFrame:
    """The turns that the edits leave, with their new roles, and the inserted ones."""
    zipped = F.arrays_zip(F.col("places").alias("place"), F.col("traced.edits").alias("edits"), F.col("traced.roles").alias("roles"))
    edited = turns.join(traced.select(F.inline(zipped)), "place")
    each = F.posexplode(F.split("edits", "")).alias("part", "edit")
    parts = edited.select("*", each).where("edit not in ('D', '')")
    state = F.substring("roles", F.col("part") + 1, F.lit(1))
    role = F.when(state == str(USER), ROLES[USER]).when(state == str(ASSISTANT), ROLES[ASSISTANT]).otherwise(F.col("role"))
    text = F.when(F.col("edit") == "I", "").otherwise(F.col("text"))
    return parts.select("conv_id", "place", "part", "edit", role.alias("role"), text.alias("text"))


def digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of repaired conversations, written as lines ``role:text``.

    The turns pass one by one, so a long conversation needs no more memory.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            ended = []
            for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                line = f"{role}:{text}".encode()
                if state is not None and conv_id == current:
                    state.update(b"\n" + line)
                    continue
                if state is not None:
                    ended.append((current, state.hexdigest()))
                current, state = conv_id, hashlib.sha256(line)
            yield as_batch(ended)
        if state is not None:
            yield as_batch([(current, state.hexdigest())])

    kind = turns.schema["conv_id"].dataType
    arrow = to_arrow_type(kind)
    as_batch = lambda rows: pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], arrow), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "sha256"])
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part")
    return ordered.select("conv_id", "role", "text").mapInArrow(hashed, f"conv_id {kind.simpleString()}, sha256 string")
