"""Joins on time: the row before, the latest row by then, and rows near in time.

None of them gathers a key in one task or pairs all rows of a key, so one key may hold a large share of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refwatch.session import materialize


def in_key_order(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """``df``, stored once, with ``_part``: the rows of a key with equal parts are in one task, and parts follow ``order``."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return materialize(df.repartitionByRange(parts, key, *order).withColumn("_part", F.spark_partition_id()))


def with_running(df: DataFrame, key: str, order: list[str], sums: dict[str, Column]) -> DataFrame:
    """Add running totals: each of ``sums``, added up over the rows of the same ``key`` up to and including this one.

    ``order`` must tell the rows of a key apart. Each task adds up its own rows of a key, and the totals of the tasks
    before it come from a table with one row per key and task.
    """
    rows = in_key_order(df.withColumns({f"_{name}": value for name, value in sums.items()}), key, order)
    totals = rows.groupBy(key, "_part").agg(*[F.sum(f"_{name}").alias(f"_{name}") for name in sums])
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = totals.select(F.col(key).alias("_key"), F.col("_part").alias("_of"), *[F.sum(f"_{name}").over(before).alias(f"_earlier_{name}") for name in sums])
    here = Window.partitionBy(key, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumns({name: F.sum(f"_{name}").over(here) for name in sums}).join(
        earlier, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_part") == F.col("_of")), "left"
    )
    return found.select(*df.columns, *[(F.col(name) + F.coalesce(F.col(f"_earlier_{name}"), F.lit(0))).alias(name) for name in sums])


def with_previous(df: DataFrame, key: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the last non-null ``value`` among the rows of the same ``key`` that come before in ``order``.

    ``order`` must tell the rows of a key apart, except copies. Rows are range-partitioned on key and order, so a
    long key spans several tasks. Each looks back within its own rows, and where it finds nothing takes what the
    tasks before it held last, from a table with one row per key and task.
    """
    rows = in_key_order(df, key, order)
    before = lambda keys, order: Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    last = rows.groupBy(key, "_part").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order))).alias("_last"))
    earlier = last.select(F.col(key).alias("_key"), F.col("_part").alias("_of"), F.last("_last", True).over(before([key], ["_part"])).alias("_earlier"))
    found = rows.withColumn(name, F.last(value, True).over(before([key, "_part"], order)))
    found = found.join(earlier, (F.col(key) == F.col("_key")) & (F.col("_part") == F.col("_of")), "left")
    return found.withColumn(name, F.coalesce(name, "_earlier")).drop("_part", "_key", "_of", "_last", "_earlier")


def latest_by(left: DataFrame, right: DataFrame, key: str, time: str, tie: str, value: str) -> DataFrame:
    """The rows of ``left`` with the ``value`` that the latest row of ``right`` held by then, or null (an as-of join).

    Both have ``key`` and ``time``; a row of ``right`` at the very time counts, and of several the one with the
    greatest ``tie``. Rows of ``right`` without a value or a time are passed over, as are rows of ``left`` without a key.
    """
    held = right.where(F.col(value).isNotNull() & F.col(time).isNotNull())
    events = held.select(F.col(key).alias("_k"), F.col(time).alias("_t"), F.lit(0).alias("_side"), F.col(tie).alias("_tie"), F.col(value).alias("_value")).unionByName(
        left.select(F.col(key).alias("_k"), F.col(time).alias("_t"), F.lit(1).alias("_side"), F.struct(*left.columns).alias("_row")), allowMissingColumns=True
    ).where(F.col("_k").isNotNull())
    found = with_previous(events, "_k", ["_t", "_side", "_tie"], "_value", "_found")
    return found.where("_side = 1").select("_row.*", F.col("_found").alias(value))


def near_in_time(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, days: int) -> DataFrame:
    """Pairs of rows with equal ``key`` whose times are at most ``days`` times 24 hours apart (a range join).

    Time is cut into spans of that length, and a row of ``left`` looks into its own span and the two beside it, so
    rows of a busy key only meet those from about the same time. The two sides share no column but ``key``.
    """
    width = days * 86_400_000_000
    span = lambda time: F.floor(F.unix_micros(time) / width)
    near = left.withColumn("_span", F.explode(F.array(*[span(left_time) + k for k in (-1, 0, 1)])))
    pairs = near.join(right.withColumn("_span", span(right_time)), [key, "_span"])
    return pairs.where(F.abs(F.unix_micros(left_time) - F.unix_micros(right_time)) <= width).drop("_span")
