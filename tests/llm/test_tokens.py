"""Token files and packing: exact round trips with the tokenizer itself."""

import random
import uuid

import numpy as np
import pytest
from tokenizers import Tokenizer

from refwatch.llm.packing import OpenSequences, pack
from refwatch.llm.token_store import make_shard, perfect_hash, read_document, read_tokens, slots_of, write_tokens
from refwatch.llm.tokens import word_tokenizer

# Made-up texts with special tokens, combining marks and unusual blanks.
ROWS = [
    (5, "It's l'ÉTÉ don 't 42 <|endoftext|>x a<|ENDOFTEXT|>"), (3, "é İ ΑΣ ﬁ\u0085b\x1cc\r\n\td"), (9, None), (1, ""), (2, " \n "),
    (7, "word " * 9000), (5, "again the same id"), (None, "no id"), (-4, "...!!! .a. A'LL"), (8, "x" * 5000),
]


def expected(text):
    return Tokenizer.from_file(word_tokenizer()).encode(text or "", add_special_tokens=False).ids + [1]


def test_store_round_trip_and_keyed_access(spark, make_docs):
    folder = f"{spark.sparkContext.getCheckpointDir()}/{uuid.uuid4().hex}"
    write_tokens(make_docs(ROWS, extra=True), word_tokenizer(), folder)
    rows = sorted(read_tokens(spark, folder).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [-4, 1, 2, 3, 5, 5, 7, 8, 9, None]
    start = 0
    for row in rows:
        own = np.frombuffer(row["ids"], "<u4").tolist()
        assert own in [expected(text) for row_id, text in ROWS if row_id == row["doc_id"]]
        assert (row["start"], row["n_tokens"]) == (start, len(own))
        start += len(own)
    for row_id, text in ROWS:
        if row_id != 5:
            assert np.frombuffer(read_document(spark, folder, row_id), "<u4").tolist() == expected(text)
    assert read_document(spark, folder, 4) is None and read_document(spark, folder, 99) is None


@pytest.mark.parametrize("count", [0, 1, 2, 5, 1000, 20_000])
def test_perfect_hash_fills_every_slot_once(count):
    draw = np.random.default_rng(count)
    keys = np.unique(draw.integers(-(2**62), 2**62, count))
    hashed = perfect_hash(keys)
    slots = slots_of(keys, *hashed)
    assert sorted(slots.tolist()) == list(range(len(keys)))
    assert [int(slots_of(keys[k : k + 1], *hashed)[0]) for k in range(min(200, len(keys)))] == slots[:200].tolist()
    others = slots_of(draw.integers(-(2**62), 2**62, 1000), *hashed)
    assert others.min() >= -1 and others.max() < max(1, len(keys))


def test_ids_that_need_more_bytes_are_refused():
    with pytest.raises(ValueError, match="65536 needs more than 2 bytes"):
        make_shard(0, [1], [np.array([5, 65536], "<u4").tobytes()], 2)
    assert make_shard(0, [1], [np.array([5, 65535], "<u4").tobytes()], 2).num_rows == 1


def test_pieces_cover_documents_and_fill_sequences_without_gaps(make_docs):
    rows = pack(make_docs(ROWS * 3, extra=True), word_tokenizer(), capacity=256, open_sequences=3).collect()
    sequences = {}
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    by_document = {}
    for row in rows:
        assert row["length"] == 256 or row["start"] + row["length"] in {len(expected(t)) for i, t in ROWS if i == row["doc_id"]}
        by_document.setdefault((row["doc_id"], row["piece"], row["start"]), []).append(np.frombuffer(row["ids"], "<u4").tolist())
    for row_id, text in ROWS:
        ids = expected(text)
        for piece, start in enumerate(range(0, len(ids), 256)):
            assert ids[start : start + 256] in by_document[row_id, piece, start]


def test_best_fit_takes_the_tightest_open_sequence():
    draw, capacity, most = random.Random(1), 50, 4
    packed, room, count = OpenSequences(capacity, most, 0), {}, 0
    for _ in range(3000):
        length = draw.randint(1, capacity)
        tight = min((r for r in room.values() if r >= length), default=None)
        sequence, offset = packed.place(length)
        left = room.pop(sequence, None)
        assert left == tight and offset == capacity - (capacity if left is None else left)
        left = (capacity if left is None else left) - length
        if left:
            if len(room) == most:
                del room[next(s for s in room if packed_closed(packed, s))]
            room[sequence] = left


def packed_closed(packed, sequence):
    return all(sequence not in own for own in packed.by_room.values())


def test_empty_table(spark, make_docs):
    folder = f"{spark.sparkContext.getCheckpointDir()}/{uuid.uuid4().hex}"
    write_tokens(make_docs([]), word_tokenizer(), folder)
    assert read_tokens(spark, folder).count() == pack(make_docs([]), word_tokenizer()).count() == 0
    assert read_document(spark, folder, 1) is None


def test_number_of_sequences_hardly_depends_on_tasks(make_docs):
    draw = np.random.default_rng(4)
    docs = make_docs([(at, "word " * int(n)) for at, n in enumerate(draw.integers(0, 300, 600))])
    counts = []
    for tasks in (1, 40):
        rows = pack(docs.repartition(tasks), word_tokenizer(), capacity=256, digest=True).collect()
        places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in rows)
        for (one, at, length), (other, after, _) in zip(places, places[1:]):
            assert after == (at + length if one == other else 0)
        counts.append(len({r["sequence_id"] for r in rows}))
    least = sum(r["length"] for r in rows) / 256
    assert max(counts) <= 1.1 * least
