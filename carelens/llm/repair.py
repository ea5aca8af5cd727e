"""Repairing the structure of conversations with the fewest edits.

A sound conversation is empty, or an optional system turn and then pairs of a user and an
assistant turn.  Turns can be kept, given another role, deleted or inserted, each at a
cost.  The cheapest edits are a shortest path through the turns with four states (nothing
yet, after the system turn, after a user, after an assistant), which costs computed from the
end backwards reveal.

Long conversations are cut into chunks that are worked on in parallel.  A chunk doesn't know the
costs behind it, so it starts from guessed ones.  Then passes run in which chunks start again
from what the next chunk found.  Old and new costs soon differ only by a constant, which
changes no decision, so a pass stops there, and passes end once no chunk changes.
Then the edits are read off forwards, for every state in which a chunk may be entered.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from carelens.llm.common import stored

CHUNK_BITS = 12  # 4096 turns
BLANKS = " \t\n\x0b\x0c\r"
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3

# states: 0 nothing yet, 1 after the system turn, 2 after a user turn, 3 after an assistant turn
START, USER, ASSISTANT = 0, 2, 3
#: The state that follows an inserted turn or one with a new role.
FOLLOWING = (USER, USER, ASSISTANT, USER)
KEPT = {(0, "s"): 1, (0, "u"): USER, (1, "u"): USER, (3, "u"): USER, (2, "a"): ASSISTANT}
#: Costs behind the last turn, and the guess for all other chunks.
AT_END = (0, 2 * INSERT, INSERT, 0)

#: Marks of edits with the role that they give: to keep and delete turns, to insert them, to give them a new role.
INSERTED, REROLED = {USER: "U", ASSISTANT: "A"}, {USER: "u", ASSISTANT: "a"}
MARKS, INITIALS = "UAua", "IIRR"

Costs = tuple[int, int, int, int]


def costs_before(code: str, after: Costs) -> Costs:
    """The least cost of the rest in each state, before a turn.

    ``code`` is the initial of the turn's role, in capitals for a truncated turn, or ``x`` for one that must go.
    """
    costs = [DELETE + c for c in after]
    if code != "x":
        more = TRUNCATED if code.isupper() else 0
        for state in range(4):
            kept = KEPT.get((state, code.lower()))
            best = REROLE + after[FOLLOWING[state]] if kept is None else min(after[kept], REROLE + after[FOLLOWING[state]])
            costs[state] = min(costs[state], more + best)
    nothing, system, user, assistant = costs
    to_user = min(user, INSERT + assistant)
    return min(nothing, INSERT + to_user), min(system, INSERT + to_user), to_user, min(assistant, INSERT + user)


def relative(costs: Costs) -> Costs:
    """Costs less a constant, so that those with the same decisions are equal."""
    return tuple(c - costs[0] for c in costs)


@lru_cache(maxsize=100_000)
def chunk_costs(codes: str, after: Costs) -> Costs:
    """The relative costs before a chunk."""
    for code in reversed(codes):
        after = costs_before(code, after)
    return relative(after)


def revised_costs(codes: str, guessed: Costs, after: Costs, before: Costs) -> Costs:
    """Like ``chunk_costs``, given the result ``before`` for ``guessed``; stops where both differ by a constant only."""
    for code in reversed(codes):
        if relative(guessed) == relative(after):
            return before
        guessed, after = costs_before(code, guessed), costs_before(code, after)
    return relative(after)


@lru_cache(maxsize=100_000)
def chunk_edits(codes: str, after: Costs, state: int, last: bool) -> tuple[str, int]:
    """The cheapest edits of a chunk entered in ``state``, as marks, and the state behind it.

    Among equally cheap edits, the alphabetically first win: delete, insert, keep, rerole.
    """
    costs = [after]
    for code in reversed(codes):
        costs.append(costs_before(code, costs[-1]))
    costs.reverse()
    edits, i = [], 0
    while i < len(codes) or last and state in (1, USER):
        least, following = costs[i][state], FOLLOWING[state]
        code = codes[i] if i < len(codes) else None
        kept = KEPT.get((state, code.lower())) if code else None
        more = TRUNCATED if code and code.isupper() else 0
        if code and DELETE + costs[i + 1][state] == least:
            edit = "D"
        elif INSERT + costs[i][following] == least:
            edit, state = INSERTED[following], following
        elif kept is not None and more + costs[i + 1][kept] == least:
            edit, state = "K", kept
        else:
            edit, state = REROLED[following], following
        edits.append(edit)
        i += edit not in INSERTED.values()
    return "".join(edits), state


# ---------------------------------------------------------------- on Spark

def in_order(df: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns with their ``place`` in the order of conversation, turn (null first), role and text, stored.

    Ranges of turns are sorted by many tasks; a conversation may lie in several, and so may equal turns.
    """
    turns = df.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                      F.coalesce(text, F.lit("")).alias("text"), F.monotonically_increasing_id().alias("landed"))
    order = ["conversation", "turn", "role", "text", "landed"]  # Spark puts nulls first
    return stored(turns.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()).drop("landed"), "turns")


def find_faults(turns: DataFrame) -> DataFrame:
    """Add ``fault``: blank, duplicate (role and text seen earlier in the conversation), truncated, or null."""
    turns = turns.withColumn("end", F.substring(F.rtrim("text", F.lit(BLANKS)), -1, 1))
    first = (turns.filter("end != ''").groupBy("conversation", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"))
             .select("place", F.lit(True).alias("is_first")))
    fault = (F.when(F.col("end") == "", "blank").when(F.col("is_first").isNull(), "duplicate").when(~F.col("end").isin(*".!?"), "truncated"))
    return turns.join(first, "place", "left").select(*(c for c in turns.columns if c != "end"), fault.alias("fault"))


def cut_into_chunks(turns: DataFrame) -> DataFrame:
    """Per conversation and chunk: ``codes`` and role ``initials`` of its turns, the ``place`` of the first, and the initial after the last, null at the end."""
    initial = F.rpad(F.substring("role", 1, 1), 1, " ")
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    rows = F.array_sort(F.collect_list(F.struct("place", code.alias("code"), initial.alias("initial"))))
    chunks = turns.groupBy("conversation", F.shiftright("place", CHUNK_BITS).alias("chunk")).agg(rows.alias("rows"))
    following = F.lead(F.substring("initials", 1, 1)).over(W.partitionBy("conversation").orderBy("chunk"))
    return chunks.select("conversation", "chunk", F.col("rows")[0]["place"].alias("place"), F.array_join("rows.code", "").alias("codes"),
                         F.array_join("rows.initial", "").alias("initials")).withColumn("next_initial", following)


COSTS = ArrayType(IntegerType())


@F.arrow_udf(COSTS)
def first_costs(codes: pa.Array, after: pa.Array) -> pa.Array:
    return pa.array([chunk_costs(c, tuple(a)) for c, a in zip(codes.to_pylist(), after.to_pylist())], pa.list_(pa.int32()))


@F.arrow_udf(COSTS)
def next_costs(codes: pa.Array, guessed: pa.Array, after: pa.Array, before: pa.Array) -> pa.Array:
    rows = zip(codes.to_pylist(), *(map(tuple, x.to_pylist()) for x in (guessed, after, before)))
    return pa.array([revised_costs(*row) for row in rows], pa.list_(pa.int32()))


@F.arrow_udf(COSTS)
def exits(codes: pa.Array, after: pa.Array, last: pa.Array) -> pa.Array:
    """The state behind each chunk for each state before it."""
    rows = zip(codes.to_pylist(), after.to_pylist(), last.to_pylist())
    return pa.array([[chunk_edits(c, tuple(a), state, end)[1] for state in range(4)] for c, a, end in rows], pa.list_(pa.int32()))


@F.arrow_udf(COSTS)
def entries(steps: pa.Array) -> pa.Array:
    """The state before each chunk of a conversation, from its chunks' ``exits``."""
    found = []
    for chunks in steps.to_pylist():
        states = [START]
        for step in chunks[:-1]:
            states.append(step[states[-1]])
        found.append(states)
    return pa.array(found, pa.list_(pa.int32()))


@F.arrow_udf(StringType())
def edits_of(codes: pa.Array, after: pa.Array, state: pa.Array, last: pa.Array) -> pa.Array:
    rows = zip(codes.to_pylist(), after.to_pylist(), state.to_pylist(), last.to_pylist())
    return pa.array([chunk_edits(c, tuple(a), s, end)[0] for c, a, s, end in rows], pa.string())


def settle_costs(chunks: DataFrame) -> DataFrame:
    """Add ``after``, the relative costs behind each chunk, and ``last`` to the ``chunks`` of conversations that have several."""
    guess = F.array(*map(F.lit, AT_END)).cast(COSTS)
    chunks = chunks.withColumns({"last": F.col("next_initial").isNull(), "after": guess})
    chunks = stored(chunks.withColumn("before", first_costs("codes", "after")), "costs")
    while True:
        found = F.lead("before").over(W.partitionBy("conversation").orderBy("chunk"))
        new = chunks.withColumn("found", F.coalesce(found, "after"))
        changed = F.col("found") != F.col("after")
        new = new.withColumns({"before": F.when(changed, next_costs("codes", "after", "found", "before")).otherwise(F.col("before")),
                               "changed": changed})
        chunks = stored(new.withColumn("after", F.col("found")).drop("found"), "costs")
        if chunks.filter("changed").isEmpty():
            return chunks.drop("changed", "before")
        chunks = chunks.drop("changed")


def find_edits(chunks: DataFrame) -> DataFrame:
    """Add ``edits``, the initials of the cheapest edits, to the ``chunks`` of all conversations."""
    alone = F.col("next_initial").isNull() & (F.count("*").over(W.partitionBy("conversation")) == 1)
    chunks = stored(chunks.withColumn("alone", alone), "chunks")
    whole = chunks.filter("alone").withColumns({"last": F.lit(True), "after": F.array(*map(F.lit, AT_END)).cast(COSTS), "state": F.lit(START)})
    several = settle_costs(chunks.filter("NOT alone")).withColumn("exits", exits("codes", "after", "last"))
    row = F.array_sort(F.collect_list(F.struct("chunk", "exits")))
    states = several.groupBy("conversation").agg(row.alias("rows")).select(
        "conversation", F.explode(F.arrays_zip(F.col("rows.chunk").alias("chunk"), entries("rows.exits").alias("state"))).alias("at")).select("conversation", "at.*")
    several = several.drop("exits").join(states, ["conversation", "chunk"])
    return whole.unionByName(several).withColumn("edits", edits_of("codes", "after", "state", "last")).drop("alone", "last", "after", "state")


def edited_turns(turns: DataFrame, chunks: DataFrame) -> DataFrame:
    """One row per edit, see ``repair_conversations``."""
    steps = chunks.select("conversation", "chunk", "place", "edits", F.posexplode(F.split("edits", "")).alias("step", "mark")).filter("mark != ''")
    # an inserted turn has no place of its own; the others count up from the chunk's first
    before = F.char_length(F.translate(F.substring("edits", F.lit(1), F.col("step")), "UA", ""))
    steps = steps.withColumn("at", F.when(~F.col("mark").isin("U", "A"), F.col("place") + before)).drop("edits", "place")
    new_role = F.when(F.lower("mark") == "u", "user").when(F.lower("mark") == "a", "assistant")
    found = turns.select(F.col("place").alias("at"), "turn", "role", "text", "fault")
    return steps.join(found, "at", "left").select(
        "conversation", "chunk", "step", F.translate("mark", MARKS, INITIALS).alias("edit"), "turn", "fault",
        F.coalesce(new_role, "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def _repaired(df: DataFrame, conversation: str, turn: str, role: str, text: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    turns = stored(find_faults(in_order(df, conversation, turn, role, text)), "faults")
    chunks = stored(find_edits(cut_into_chunks(turns)), "edits")
    return turns, chunks, edited_turns(turns, chunks)


def repair_conversations(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The cheapest edits that give every conversation a sound structure, one row per edit.

    Turns are read in the order of ``turn`` (null first), then role and text.  ``edit`` is K (keep),
    R (another role, cost 3), D (delete, cost 4) or I (insert an empty turn, cost 3).  ``fault`` is the
    turn's first fault: ``blank`` texts and ``duplicate`` turns have to go, and each ``truncated``
    one that stays costs 3.  ``role`` and ``text`` are those after the edit; rows with another edit than D,
    in the order of ``chunk`` and ``step``, are the repaired conversation.  Of equally cheap
    repairs, the alphabetically first is taken.  Null roles and texts count as empty; other columns are left out.
    """
    return _repaired(df, conversation, turn, role, text)[2].withColumnRenamed("conversation", conversation)


def repair_reports(df: DataFrame, conversations: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """One row for each id in ``conversations``: the faults found in its turns ``df``, the cost of the repair, and what it gives.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns whose roles can't follow each
    other, ``audit`` has the initials of all edits, and ``repaired_sha256`` is the hash of the repaired
    turns as lines of ``role:text``.  A conversation without turns has zeros and empty texts.
    """
    turns, chunks, edits = _repaired(df, conversation, turn, role, text)
    fault = lambda name: F.count_if(F.col("fault") == name).alias(name)
    faults = (turns.groupBy("conversation", "turn").agg(*map(fault, ("blank", "duplicate", "truncated"))).groupBy("conversation")
              .agg((F.max("turn") - F.min("turn") + 1 - F.count("turn")).alias("gaps"), *(F.sum(n).alias(n) for n in ("blank", "duplicate", "truncated"))))
    initials = F.concat("initials", F.coalesce("next_initial", F.lit("")))
    legal = F.regexp_count(initials, F.lit("(?=su|ua|au)"))
    order = chunks.groupBy("conversation").agg(F.sum(F.char_length(initials) - 1 - legal).alias("illegal"))

    stays = F.col("edit") != "D"
    cost = (F.when(~stays, DELETE).when(F.col("edit") == "I", INSERT).when(F.col("edit") == "R", REROLE).otherwise(0)
            + F.when(stays & (F.col("fault") == "truncated"), TRUNCATED).otherwise(0))
    steps = F.array_sort(F.collect_list(F.struct("chunk", "step", "edit", F.when(stays, F.concat_ws(":", "role", "text")).alias("line"))))
    repairs = edits.groupBy("conversation").agg(F.sum(cost).alias("cost"), steps.alias("steps")).select(
        "conversation", "cost", F.array_join("steps.edit", "").alias("audit"), F.sha2(F.array_join("steps.line", "\n"), 256).alias("repaired_sha256"))

    found = conversations.select(F.col(conversation).alias("conversation")).distinct()
    for part in (faults, order, repairs):
        found = found.join(part, "conversation", "left")
    counts = (F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    return found.select(F.col("conversation").alias(conversation), *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
