"""Document access, word hashing and winnowing shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Stands for a missing document id inside the operators: it sorts after every real id.
NO_ID = 2**63 - 1
#: Marks the columns that an operator passes through.
OWN = "own "
#: Documents are handled in slices of so many, which bounds what a Python worker holds at once.
SLICE_ROWS = 64

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def with_ids(docs: DataFrame, carry: bool = False) -> DataFrame:
    """Columns `id` (never null, see NO_ID) and `text` (bytes, null as empty); with `carry` also all others, set
    apart under OWN so that no name clashes with an operator's."""
    others = [docs[f"`{c}`"].alias(OWN + c) for c in docs.columns if c not in ("doc_id", "text")] if carry else []
    return docs.select(
        F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID)).alias("id"),
        F.coalesce(docs["text"].cast("binary"), F.lit(b"")).alias("text"),
        *others,
    )


def real_id(column: str = "id"):
    return F.when(F.col(column) != NO_ID, F.col(column))


def result(frame: DataFrame, *columns: str) -> DataFrame:
    """`doc_id`, an operator's own columns, and the carried ones that none of them replaces."""
    carried = [F.col(f"`{c}`").alias(c.removeprefix(OWN)) for c in frame.columns if c.startswith(OWN) and c.removeprefix(OWN) not in columns]
    return frame.select(real_id().alias("doc_id"), *columns, *carried)


def add_columns(frame: DataFrame, function: Callable[..., tuple], inputs: list[str], schema: str) -> DataFrame:
    """The frame with the columns of `schema`, which `function` makes from each row's `inputs`.

    It counts as nondeterministic, or Spark would call it once more for a filter on what it made.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(*columns: pa.Array) -> pa.Array:
        parts = []
        for start in range(0, len(columns[0]), SLICE_ROWS):
            rows = [function(*row) for row in zip(*(c.slice(start, SLICE_ROWS).to_pylist() for c in columns))]
            parts.append(pa.StructArray.from_arrays([pa.array(c, type=f.type) for c, f in zip(zip(*rows), arrow)], fields=list(arrow)))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(list(arrow)))

    kept = [c for c in frame.columns if c not in arrow.names]
    made = frame.withColumn("made", F.arrow_udf(run, StructType.fromDDL(schema)).asNondeterministic()(*inputs))
    return made.select(*[f"`{c}`" for c in kept], "made.*")


def flat_map(frame: DataFrame, function: Callable[..., Iterable[tuple]], schema: str) -> DataFrame:
    """Rows that `function` yields for each row's values, moved as Arrow batches."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                rows = [out for row in zip(*(c.to_pylist() for c in part.columns)) for out in function(*row)]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, type=f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow
                    )

    return frame.mapInArrow(run, schema)


def word_hashes(words: list[bytes]) -> np.ndarray:
    values = np.empty(len(words), dtype=object)
    values[:] = words
    return pd.util.hash_array(values, categorize=False)


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of `size` consecutive words; none if there are fewer."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.full(count, size, np.uint64)
    for at in range(size):
        total = (total ^ hashes[at : at + count]) * _FACTOR
        total ^= total >> np.uint64(29)
    return total * _MIX


def winnow(hashes: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Seeds of every window of `span` words: the least hash among the window's shorter grams.

    Returns the gram hashes and, for each window start, the position of its seed. Equal windows choose
    equal seeds at the same distance, so texts that share `span` words share a seed.
    """
    size = max(1, span // 2)
    small = grams(hashes, size)
    width = span - size + 1
    if len(small) < width:
        return small, np.empty(0, np.int64)
    return small, np.lib.stride_tricks.sliding_window_view(small, width).argmin(axis=1) + np.arange(len(small) - width + 1)
