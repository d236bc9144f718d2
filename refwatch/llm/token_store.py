"""Binary token files with keyed access to single documents."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from refwatch.llm.texts import NO_ID, documents, flat_map, real_id, with_ids
from refwatch.llm.tokens import token_ids, word_tokenizer
from refwatch.session import checkpoint_dir

#: A shard is closed when it holds so many ids.
SHARD_IDS = 2_000_000
#: Places that a level of the hash has for each key that is still without one.
PLACES = 2

STORE = (
    "shard long, first_id long, last_id long, n_ids long, width int, ids binary, ends binary, keys binary, "
    "levels binary, bits binary, ranks binary, slots binary"
)


def key_hash(keys: np.ndarray, seed: int) -> np.ndarray:
    step = np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (np.asarray(keys, np.int64).view(np.uint64) + step) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(29))


def perfect_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A minimal perfect hash of distinct keys: sizes of its levels, their places as bits, and bits before each word.

    All keys are thrown into the places of the first level; those alone in theirs keep it, the others go on to the
    next level. A key's slot is the number of places taken before its own, over all levels.
    """
    levels, taken = [], [np.zeros(0, bool)]
    while len(keys):
        size = PLACES * len(keys)
        place = (key_hash(keys, len(levels)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(place, minlength=size) == 1
        levels.append(size)
        taken.append(alone)
        keys = keys[~alone[place]]
    bits = np.packbits(np.concatenate(taken), bitorder="little")
    words = np.pad(bits, (0, -len(bits) % 8)).view("<u8")
    ranks = np.cumsum(np.bitwise_count(words), dtype="<i4") - np.bitwise_count(words)
    return np.array(levels, "<i4"), words, ranks.astype("<i4")


def slots_of(keys: np.ndarray, levels: np.ndarray, words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The slot of each key; a key that the hash wasn't made of gets any slot, or -1."""
    slots, left, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    for level, size in enumerate(levels.tolist()):
        place = start + (key_hash(keys[left], level) % np.uint64(size)).astype(np.int64)
        word, bit = words[place >> 6], (place & 63).astype(np.uint64)
        taken = (word >> bit & np.uint64(1)).astype(bool)
        before = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
        slots[left[taken]] = (ranks[place >> 6] + before)[taken]
        left, start = left[~taken], start + size
    return slots


def rows_of(shard: dict, keys: np.ndarray) -> np.ndarray:
    """The row of the first document with each key in a shard, or -1: a hash and a stored key, whatever the shard's size."""
    parts = (np.frombuffer(shard[c], t) for c, t in (("levels", "<i4"), ("bits", "<u8"), ("ranks", "<i4")))
    slots, order, stored = slots_of(keys, *parts), np.frombuffer(shard["slots"], "<i4"), np.frombuffer(shard["keys"], "<i8")
    rows = np.where(slots >= 0, order[slots], -1)
    return np.where((rows >= 0) & (stored[rows] == keys), rows, -1)


def ids_at(shard: dict, row: int) -> tuple[int, bytes]:
    """Where the ids of a document of a shard start, and the ids."""
    ends = np.frombuffer(shard["ends"], "<i8")
    start = int(ends[row - 1]) if row else 0
    ids = np.frombuffer(shard["ids"], f"<u{shard['width']}", int(ends[row]) - start, start * shard["width"])
    return start, ids.astype("<u4").tobytes()


def make_shard(number: int, keys: list[int], texts: list[bytes], width: int) -> pa.RecordBatch:
    """`ids` holds the raw ids of all documents in order, `ends` where each one ends and `keys` whose they are.

    The stored keys serve as fingerprints: a key that isn't in the shard is told from the one in its slot.
    """
    keys = np.array(keys, "<i8")
    distinct, first = np.unique(keys, return_index=True)
    hashed = perfect_hash(distinct)
    order = np.empty(len(distinct), "<i4")
    order[slots_of(distinct, *hashed)] = first
    ends = np.cumsum([len(t) // 4 for t in texts], dtype="<i8")
    ids = np.frombuffer(b"".join(texts), "<u4")
    if len(ids) and int(ids.max()) >> (8 * width):
        raise ValueError(f"token id {ids.max()} needs more than {width} bytes")
    values = (number, int(keys[0]), int(keys[-1]), len(ids), width, *(x.tobytes() for x in (ids.astype(f"<u{width}"), ends, keys, *hashed, order)))
    types = [pa.int64()] * 4 + [pa.int32()] + [pa.binary()] * 7
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], [c.split()[0] for c in STORE.split(", ")])


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, width: int = 2) -> None:
    """Writes the ids of all documents to a new `folder`, in ascending order of doc_id.

    The folder is a table of shards; Spark's writer puts it on any file system and cleans up after lost tasks.
    A shard holds raw ids of `width` bytes (2 serve vocabularies of up to 65,536), the documents' keys and ends,
    and a minimal perfect hash of the keys. Null texts are empty, null ids come last, and of rows that repeat a
    doc_id keyed access gives the first one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, texts, held, number = [], [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(batch.num_rows):
                keys.append(batch["id"][at].as_py())
                texts.append(token_ids(batch["text"][at].as_py(), tokenizer))
                held += len(texts[-1]) // 4
                if held >= SHARD_IDS:
                    yield make_shard(number, keys, texts, width)
                    keys, texts, held, number = [], [], 0, number + 1
        if keys:
            yield make_shard(number, keys, texts, width)

    with_ids(docs).repartitionByRange("id").sortWithinPartitions("id").mapInArrow(run, STORE).write.parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a store: `doc_id`, `start` (ids of all documents before it), `n_tokens` and `ids`.

    Each one is looked up by its key. Only later rows of a repeated key aren't in the hash; they are read in place.
    """
    store = spark.read.parquet(folder)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = store.select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))  # one short row a shard
    columns = ["shard", "width", "ids", "ends", "keys", "levels", "bits", "ranks", "slots"]

    def split(*values):
        shard = dict(zip(columns, values))
        keys = np.frombuffer(shard["keys"], "<i8")
        again = np.r_[False, keys[1:] == keys[:-1]]
        for key, row in zip(keys.tolist(), np.where(again, np.arange(len(keys)), rows_of(shard, keys)).tolist()):
            start, ids = ids_at(shard, row)
            yield shard["shard"], key, start, len(ids) // 4, ids

    own = flat_map(store.select(columns), split, "shard long, id long, at long, n_tokens long, ids binary")
    return own.join(starts, "shard").select(real_id().alias("doc_id"), (F.col("base") + F.col("at")).alias("start"), "n_tokens", "ids")


def read_document(spark: SparkSession, folder: str, doc_id: int | None) -> bytes | None:
    """The ids of one document as little-endian unsigned 32-bit integers, or None if the store doesn't have it.

    Column statistics lead to the one shard that can hold the key.
    """
    key = NO_ID if doc_id is None else doc_id
    shards = spark.read.parquet(folder).where((F.col("first_id") <= key) & (F.col("last_id") >= key)).orderBy("shard")
    for shard in map(Row.asDict, shards.toLocalIterator()):
        row = int(rows_of(shard, np.array([key], np.int64))[0])
        if row >= 0:
            return ids_at(shard, row)[1]
    return None


def stored_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the ids of all documents beside the checkpoints and reads them back: place, length and checksum."""
    target = f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    write_tokens(documents(spark, folder), word_tokenizer(), target)
    return read_tokens(spark, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
