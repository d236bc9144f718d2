"""Packing of tokenized documents into sequences of bounded length."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refwatch.llm.texts import SLICE_ROWS, documents, real_id, with_ids
from refwatch.llm.tokens import token_ids, word_tokenizer
from refwatch.session import store_table

#: Sequences that a task keeps open at once.
OPEN_SEQUENCES = 1000
#: Sequence numbers of one task start at its partition number times this.
TASK_RANGE = 1 << 33
#: Sequences with room left that one task fits together.
REFILLED_AT_ONCE = 100_000


class OpenSequences:
    """Best fit over a bounded number of open sequences.

    Bit f of `free` is set while some open sequence has room for exactly f more tokens.
    """

    def __init__(self, capacity: int, most: int, first: int):
        self.capacity, self.most, self.next = capacity, most, first
        self.free, self.by_room, self.count = 0, {}, 0

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and offset for a piece: where it leaves the least room."""
        fitting = self.free >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self.take(room)
        else:
            room, sequence = self.capacity, self.next
            self.next += 1
        if room > length:
            if self.count == self.most:
                self.take((self.free & -self.free).bit_length() - 1)  # the fullest closes
            self.by_room.setdefault(room - length, []).append(sequence)
            self.free |= 1 << (room - length)
            self.count += 1
        return sequence, self.capacity - room

    def take(self, room: int) -> int:
        sequences = self.by_room[room]
        sequence = sequences.pop()
        if not sequences:
            del self.by_room[room]
            self.free ^= 1 << room
        self.count -= 1
        return sequence


def merge_sequences(fills: DataFrame, capacity: int) -> DataFrame:
    """Fits sequences with room left (`sequence_id`, `fill`) together, the fullest first.

    Returns for each the sequence `into` which it moves, named after its first part, and its `shift` there.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, names = OpenSequences(capacity, REFILLED_AT_ONCE * 2, 0), []
        for batch in batches:
            into, shifts = [], []
            for sequence_id, fill in zip(batch["sequence_id"].to_pylist(), batch["fill"].to_pylist()):
                sequence, shift = sequences.place(fill)
                if sequence == len(names):
                    names.append(sequence_id)
                into.append(names[sequence])
                shifts.append(shift)
            yield pa.RecordBatch.from_pydict({"moved": batch["sequence_id"], "into": pa.array(into, pa.int64()), "shift": pa.array(shifts, pa.int64())})

    tasks = 1 + fills.count() // REFILLED_AT_ONCE
    in_order = fills.repartition(tasks, F.xxhash64("sequence_id")).sortWithinPartitions(F.col("fill").desc(), "sequence_id")
    return in_order.mapInArrow(run, "moved long, into long, shift long")


def pack(docs: DataFrame, tokenizer: str, capacity: int = 4096, open_sequences: int = OPEN_SEQUENCES, digest: bool = False) -> DataFrame:
    """Pieces of tokenized documents and their places in sequences of at most `capacity` tokens.

    Returns `doc_id`, `piece` (from 0), `start` (the document's ids before it), `ids` (little-endian unsigned
    32-bit integers; with `digest` their checksum `ids_crc32` instead), `length`, `sequence_id` and `offset`. Only
    documents of more than `capacity` tokens are cut. Each document ends with an end id, so null and empty texts are
    one id long; repeated rows are packed each on its own.

    Every task packs its own documents as they come, with at most `open_sequences` places remembered. The pieces
    are stored beside the checkpoints. What room the tasks left is then filled by moving whole sequences together, for
    which only their numbers and fills are shuffled, so the number of sequences hardly depends on that of tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(capacity, open_sequences, TaskContext.get().partitionId() * TASK_RANGE)
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(first, SLICE_ROWS)
                rows = []
                for row_id, text in zip(part["id"].to_pylist(), part["text"].to_pylist()):
                    ids = token_ids(text, tokenizer)
                    for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                        own = ids[4 * start : 4 * (start + capacity)]
                        rows.append((row_id, piece, start, own, len(own) // 4, *sequences.place(len(own) // 4)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()))],
                    ["id", "piece", "start", "ids", "length", "sequence_id", "offset"],
                )

    schema = "id long, piece int, start long, ids binary, length long, sequence_id long, offset long"
    content = F.crc32("ids").alias("ids_crc32") if digest else F.col("ids")
    packed, _ = store_table(with_ids(docs).mapInArrow(run, schema).select("id", "piece", "start", content, "length", "sequence_id", "offset"))
    fills = packed.groupBy("sequence_id").agg(F.sum("length").alias("fill")).where(F.col("fill") < capacity)
    moved, _ = store_table(merge_sequences(fills, capacity))
    return packed.join(moved, F.col("sequence_id") == F.col("moved"), "left").select(
        real_id().alias("doc_id"), "piece", "start", "ids_crc32" if digest else "ids", "length",
        F.coalesce("into", "sequence_id").alias("sequence_id"), (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )


def packed_pieces(docs: DataFrame) -> DataFrame:
    """The pieces with a checksum of their ids in place of the ids."""
    return pack(docs, word_tokenizer(), digest=True).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packed_pieces(documents(spark, folder))
