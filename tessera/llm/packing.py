"""Pack documents into training sequences of several permitted lengths.

Documents are dealt over partitions by key and packed there, so no task sees more than its share.
Best fit, longest first: a piece goes into the open sequence that it fills best. When none has room,
a new one is opened at the permitted length with the least cost per word that it can be expected to
hold. At the end each sequence shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from tessera.llm.word_counts import word_count

CAPACITIES = (512, 1024, 2048, 4096)


def sequence_cost(capacity: int) -> float:
    """Relative cost of training on one sequence: linear layers, and attention that grows with the square."""
    return capacity * (1 + capacity / 16384)


def best_fit(lengths: Sequence[int], capacities: Sequence[int] = CAPACITIES,
             cost: Callable[[int], float] = sequence_cost) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place pieces of the given lengths, none over the largest capacity.

    Returns each piece's sequence and its offset in it, and the final capacity of each sequence.
    """
    capacities = sorted(capacities)
    order = np.argsort(-np.asarray(lengths, np.int64), kind="stable")
    home, offset = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
    size: list[int] = []
    used: list[int] = []
    with_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set when a sequence with room for exactly r words is open
    unused = min(lengths, default=0) / 2
    for i in order:
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            k = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room = min((c for c in capacities if c >= length), key=lambda c: cost(c) / max(length, c - unused))
            k = len(size)
            size.append(room)
            used.append(0)
        home[i], offset[i] = k, used[k]
        used[k] += length
        if room > length:
            with_room.setdefault(room - length, []).append(k)
            rooms |= 1 << (room - length)
    steps = np.asarray(capacities)
    return home, offset, steps[np.searchsorted(steps, np.asarray(used, np.int64))]


def pack_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", capacities: Sequence[int] = CAPACITIES,
                   chunk: int = 1 << 17) -> DataFrame:
    """(key, piece, start, n_words, sequence_id, capacity, offset): where every word of every document goes.

    A document longer than the largest capacity is cut into pieces of that length and a rest.
    Repeated rows are packed each for itself. A document without words has one row with no sequence.
    ``chunk`` pieces are packed at a time, which bounds a task's memory.
    """
    largest = max(capacities)
    schema = docs.select(docs[key].alias(key)).schema
    kind = schema[0].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        waiting: list[pa.RecordBatch] = []

        def flush() -> pa.RecordBatch:
            nonlocal first
            rows = pa.Table.from_batches(waiting).combine_chunks()
            waiting.clear()
            lengths = rows.column("n_words").to_numpy()
            home, offset, size = best_fit(lengths, capacities)
            empty = lengths == 0
            out = rows.append_column("sequence_id", pa.array(home + first, pa.int64(), mask=empty))
            out = out.append_column("capacity", pa.array(size[home], pa.int32(), mask=empty))
            first += len(size)
            return out.append_column("offset", pa.array(offset, pa.int32(), mask=empty)).to_batches()[0]

        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= chunk:
                yield flush()
        if waiting:
            yield flush()

    last = F.floor(F.greatest(F.col("n") - 1, F.lit(0)) / largest)
    pieces = (docs.select(docs[key].alias(key), word_count(docs[text]).alias("n"))
              .withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), last)))
              .select(key, "piece", (F.col("piece") * largest).alias("start"),
                      F.least(F.col("n") - F.col("piece") * largest, F.lit(largest)).alias("n_words")))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.repartition(parts, key, "piece").sortWithinPartitions(key, "piece", "n_words")
    return dealt.mapInArrow(pack, f"`{key}` {kind}, piece long, start long, n_words long, "
                                  "sequence_id long, capacity int, offset int")
