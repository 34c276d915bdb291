"""Repair the turn structure of damaged conversations with the cheapest edits.

A sound conversation is an optional system turn and then user and assistant in turn, ending with the
assistant. Built-in functions find the faults of each turn and reduce a conversation to one character
per turn. For whole batches of such strings at once, a cost table over (turn, state of the
dialogue) then gives every edit that lies on some cheapest repair. Those edits are ranked by the
letters that follow them, for 1, 2, 4, ... letters, while pointers to the edit so many steps ahead
double; the ranks pick each conversation's first edit and the pointers all later ones, so that of
equally cheap repairs the one with the least letters is taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F, types as T

from tessera.llm.native import SPACES, let, total
from tessera.llm.text_arrays import text_array

REPAIR = T.StructType([
    T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType()),
    T.StructField("turns", T.ArrayType(T.StructType([T.StructField("source", T.IntegerType()), T.StructField("role", T.StringType())])))])

#: Letters of the edits, and what they cost; a truncated turn that stays costs more.
DELETE, INSERT, KEEP, REROLE = range(4)
LETTERS = np.frombuffer(b"DIKR", np.uint8)
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
NEVER = 1 << 40

#: States: nothing said, after the system, after the user, after the assistant, not allowed.
STATES = 5
NEXT_STATE = np.array([2, 2, 3, 2, 4])  # after an inserted or reassigned turn, whose role the state decides
FINAL = np.array([0, NEVER, NEVER, 0, NEVER])
#: One character per turn: role initial (o: any other), upper case when truncated; x must go; the end.
CODES = "suaoSUAOx."
KEPT_STATE = np.array([[1, 4, 4, 4, 4], [2, 2, 4, 2, 4], [4, 4, 3, 4, 4], [4] * 5] * 2 + [[4] * 5] * 2)
STAY_COST = np.array([0] * 4 + [TRUNCATED_COST] * 4 + [NEVER] * 2)
CODE_NUMBER = np.zeros(128, np.int64)
CODE_NUMBER[[ord(c) for c in CODES]] = np.arange(len(CODES))


def _with_inserts(cost: np.ndarray) -> np.ndarray:
    """Costs when turns may be inserted first; more than two never help."""
    for _ in range(2):
        cost = np.minimum(cost, INSERT_COST + cost[:, NEXT_STATE])
    return cost


def _costs(codes: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Least cost of repairing what follows, for each place and state; ``codes`` has an end mark per conversation."""
    cost = np.full((len(codes), STATES), NEVER)
    cost[ends] = _with_inserts(FINAL[None, :])
    longest_first = np.argsort(-lengths, kind="stable")
    reach = np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0) + 1), side="left")
    for back in range(1, lengths.max(initial=0) + 1):
        at = ends[longest_first[:len(lengths) - reach[back]]] - back
        after, code = cost[at + 1], codes[at]
        stay = STAY_COST[code][:, None]
        kept = np.take_along_axis(after, KEPT_STATE[code], axis=1) + stay
        cost[at] = _with_inserts(np.minimum(np.minimum(kept, after + DELETE_COST), after[:, NEXT_STATE] + REROLE_COST + stay))
    return cost


def _cheapest_edits(codes: np.ndarray, cost: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(node, letter, target node) of all edits on a cheapest repair, by node; a node is place * STATES + state."""
    place, state = np.arange(len(codes))[:, None], np.arange(STATES)
    is_end = (codes == CODES.index("."))[:, None]
    stay = STAY_COST[codes][:, None]
    target = np.empty((len(codes), STATES, 4), np.int64)
    spent = np.empty_like(target)
    target[:, :, DELETE], spent[:, :, DELETE] = (place + 1) * STATES + state, np.where(is_end, NEVER, DELETE_COST)
    target[:, :, INSERT], spent[:, :, INSERT] = place * STATES + NEXT_STATE, INSERT_COST
    target[:, :, KEEP], spent[:, :, KEEP] = (place + 1) * STATES + KEPT_STATE[codes], stay
    target[:, :, REROLE], spent[:, :, REROLE] = (place + 1) * STATES + NEXT_STATE, stay + REROLE_COST
    flat = np.append(cost.reshape(-1), np.full(STATES, NEVER))
    best = (cost[:, :, None] < NEVER) & (spent + flat[target] == cost[:, :, None])
    node, letter = np.nonzero(best.reshape(-1, 4))
    return node, letter, target[best]


def repair_codes(texts: pa.Array) -> pa.StructArray:
    """The REPAIR struct of each string of turn codes: cost, edit letters, and source and new role per turn left."""
    marked = pc.binary_join_element_wise(texts.cast(pa.string()), pa.scalar("."), pa.scalar(""))
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    codes = CODE_NUMBER[np.frombuffer("".join(marked.to_pylist()).encode(), np.uint8)]
    ends = np.cumsum(lengths + 1) - 1
    begins = ends - lengths
    cost = _costs(codes, ends, lengths)
    node, letter, target = _cheapest_edits(codes, cost)

    # the edit after the last stands for the end: it comes first in order and follows itself
    end = len(node)
    rank = np.append(letter + 1, 0)
    leaving = np.searchsorted(node, target)  # edits leaving a node stand together, the least letter first
    goes_on = np.append(node, -1)[leaving] == target
    ahead = np.append(np.where(goes_on, leaving, end), end)
    left, jumps = np.append(np.ones(end, np.int64), 0), []
    while True:
        jumps.append(ahead)
        if (ahead == end).all():
            break
        rank = np.unique(rank * (end + 2) + rank[ahead], return_inverse=True)[1]
        left, ahead = left + left[ahead], ahead[ahead]

    first, last = np.searchsorted(node, begins * STATES), np.searchsorted(node, begins * STATES, side="right")
    on_path = np.zeros(end + 1, dtype=bool)
    on_path[[a + int(np.argmin(rank[a:b])) for a, b in zip(first, last) if a < b]] = True
    for jump in reversed(jumps):
        on_path[jump[on_path]] = True
    path = np.flatnonzero(on_path[:end])
    place = node[path] // STATES
    owner = np.searchsorted(ends, place)
    order = np.lexsort((-left[path], owner))
    path, place, owner = path[order], place[order], owner[order]

    each = np.arange(len(lengths) + 1)
    audit = text_array(LETTERS[letter[path]], np.searchsorted(owner, each))
    stays = letter[path] != DELETE
    path, place, owner = path[stays], place[stays], owner[stays]
    source = np.where(letter[path] == INSERT, -1, place - begins[owner])
    role = np.where(letter[path] == KEEP, None, np.where(target[path] % STATES == 2, "user", "assistant"))
    turns = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, each), pa.int32()), pa.StructArray.from_arrays(
        [pa.array(source, pa.int32()), pa.array(role, pa.string())], names=["source", "role"]))
    return pa.StructArray.from_arrays([pa.array(cost[begins, 0], pa.int64()), audit, turns], names=REPAIR.names)


def _add_repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column("repair", repair_codes(batch.column("codes")))


def _faults(rows: Column) -> Column:
    """The first fault of each turn: b(lank), d(uplicate of an earlier turn), t(runcated), or nothing."""

    def later_copies(s: Column) -> Column:
        same = lambda x, i: F.coalesce((F.get(s, i - 1)["role"] == x["role"]) & (F.get(s, i - 1)["text"] == x["text"]), F.lit(False))
        return F.sort_array(F.transform(s, lambda x, i: F.struct(x["i"].alias("i"), same(x, i).alias("copy"))))

    numbered = F.transform(rows, lambda x, i: F.struct(x["role"].alias("role"), x["text"].alias("text"), i.alias("i")))
    copies = let(F.sort_array(numbered), later_copies)
    said = lambda x: F.btrim(x["text"], F.lit(SPACES))
    return let(copies, lambda c: F.transform(rows, lambda x, i: F.when(said(x) == "", "b").when(F.get(c, i)["copy"], "d")
                                             .when(~F.right(said(x), F.lit(1)).isin(".", "!", "?"), "t").otherwise("")))


def repair_conversations(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and the repaired turns.

    Columns: conv_id; gaps, the turn numbers missing between the first and the last; blank, duplicate
    and truncated, how many turns have each as their first fault; illegal, the neighbours whose roles
    may not follow each other; cost and ``audit``, the repair and its letters (Keep, Rerole, Delete,
    Insert) in order; ``turns``, an array of (role, text) after it. Turns are sorted by number (null
    first), then role and text. A null role or text counts as empty, so the turn as blank. Roles count
    by their first letter. Rows without a conversation id form one conversation. A conversation must
    fit in one row, as its repaired text does.
    """
    rows = turns.select(turns[conv].alias("conv_id"), F.struct(
        turns[turn].alias("turn"), F.coalesce(turns[role], F.lit("")).alias("role"),
        F.coalesce(turns[text], F.lit("")).alias("text")).alias("row"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    initial = lambda x: F.left(x["role"], F.lit(1))
    known = lambda x: F.when(initial(x).isin("s", "u", "a"), initial(x)).otherwise("o")
    code = lambda x, fault: (F.when(fault.isin("b", "d"), "x").when(fault == "t", F.upper(known(x))).otherwise(known(x)))
    judged = (grouped.withColumn("faults", _faults(F.col("rows")))
              .withColumn("codes", F.array_join(F.zip_with("rows", "faults", code), "")))
    judged = judged.mapInArrow(_add_repairs, T.StructType([*judged.schema, T.StructField("repair", REPAIR)]))

    numbers = F.array_distinct(F.filter(F.transform("rows", lambda x: x["turn"]), lambda t: t.isNotNull()))
    pairs = F.transform("rows", lambda x, i: F.when((i > 0) & ~F.concat(initial(F.get("rows", i - 1)), initial(x))
                                                    .isin("su", "ua", "au"), 1).otherwise(0))
    count = lambda fault: F.size(F.filter("faults", lambda x: x == fault)).cast("long")
    source = lambda t: F.get("rows", t["source"])
    return judged.select(
        "conv_id", let(numbers, lambda n: F.when(F.size(n) > 0, F.array_max(n) - F.array_min(n) + 1 - F.size(n)).otherwise(0))
        .cast("long").alias("gaps"), count("b").alias("blank"), count("d").alias("duplicate"), count("t").alias("truncated"),
        total(pairs).alias("illegal"), "repair.cost", "repair.audit",
        F.transform("repair.turns", lambda t: F.struct(F.coalesce(t["role"], source(t)["role"]).alias("role"),
                                                       F.coalesce(source(t)["text"], F.lit("")).alias("text"))).alias("turns"))
