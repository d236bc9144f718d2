"""Gap-free row numbers in stored order, without a single-partition window.

A global ``row_number()`` moves every row into one task. Instead the rows are
range-partitioned in order, sorted and stored once, each with its place in its
partition. A running sum over the small table of rows per partition gives each
partition's offset, and offset and place make the number. The numbering does
not depend on how the input was split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refwatch.session import materialize
from refwatch.sources.tables import POS

# Consecutive input rows that always go to the same partition.
BUCKET_ROWS = 1 << 12


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    *,
    id_col: str,
    start: int = 1,
    pos: str = POS,
    bucket_rows: int = BUCKET_ROWS,
    columns: Sequence[str] | None = None,
    in_order: bool = False,
) -> DataFrame:
    """Add ``id_col`` = start, start + 1, ... in the order given by ``order``.

    ``order`` must start with the position column ``pos`` (a struct of file
    and row) and be a total order. Rows move between tasks once and are stored;
    only ``columns`` of them are kept where given. The result reads them in the
    order of their numbers, so it can be written as it comes. Rows that already
    lie ``in_order`` over all partitions are stored where they are.
    """
    bucket = F.struct(F.col(f"{pos}.file").alias("file"), F.floor(F.col(f"{pos}.row") / bucket_rows).alias("block"))
    kept = [c for c in df.columns if c != id_col] if columns is None else list(columns)
    # The id holds the number of the partition above the lower 33 bits, and there the row's place in it.
    ordered = df if in_order else df.repartitionByRange(bucket).sortWithinPartitions(*order)
    stored = materialize(
        ordered.select(*kept, F.monotonically_increasing_id().alias("_place"))
    ).withColumn("_part", F.shiftright("_place", 33))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset")
    )
    place = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    numbered = stored.join(F.broadcast(offsets), "_part")  # one row for each partition
    return numbered.select(*kept, (F.col("_offset") + place + F.lit(start)).cast("long").alias(id_col))
