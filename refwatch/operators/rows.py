"""Row-set operators: whole-row de-duplication and per-key "latest" reductions.

All of them are single aggregations, so Spark combines map-side before the
shuffle: a hot key costs one partial row per task, not one task holding all
of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refwatch.session import materialize
from refwatch.sources.tables import POS

#: So many hashes of repeated rows are sent to every task at most (8 bytes each).
MOST_REPEATED = 1 << 21


def data_columns(df: DataFrame, pos: str = POS) -> list[str]:
    return [c for c in df.columns if c != pos]


def distinct_first(df: DataFrame, columns: Sequence[str] | None = None, pos: str = POS) -> DataFrame:
    """One row per distinct combination of ``columns`` (all data columns by
    default, null equal to null), positioned at its first copy.

    The position of the kept row is the smallest position among its copies,
    which is what "a distinct row sits at its first copy" means.
    """
    cols = list(columns) if columns is not None else data_columns(df, pos)
    return df.groupBy(*cols).agg(F.min(pos).alias(pos)).select(*df.columns)


def distinct_first_of_few(df: DataFrame, unhashed: Sequence[str] = ()) -> DataFrame:
    """``distinct_first`` for tables in which few rows have copies: only those rows move between tasks.

    Equal rows have equal hashes, so a row whose hash is unique has no copy and stays where it was read. Rows whose
    hash repeats are compared as a whole. ``unhashed`` columns, such as costly ones, are left to that comparison.
    Where too many hashes repeat, all rows are compared as a whole.
    """
    mark = F.xxhash64(*[c for c in data_columns(df) if c not in unhashed])
    repeated = materialize(df.groupBy(mark.alias("_mark")).count().where("count > 1").select("_mark"))
    if repeated.count() > MOST_REPEATED:
        return distinct_first(df)
    marked, repeated = df.withColumn("_mark", mark), F.broadcast(repeated)
    alone = marked.join(repeated, "_mark", "left_anti").select(*df.columns)
    return alone.unionByName(distinct_first(marked.join(repeated, "_mark", "left_semi").select(*df.columns)))


def latest_non_null(
    df: DataFrame,
    key: str,
    order: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Per non-null ``key``, each column's value at the latest row (by ``order``)
    whose value in that column is non-null.

    Columns are reduced separately, so one output row may mix rows: an older
    non-null phone survives a newer null one. ``order`` must be a total order
    (include the position) so the result is deterministic.
    """
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c) for c in columns]
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def latest_row(df: DataFrame, key: str, order: Column, columns: Sequence[str]) -> DataFrame:
    """Per non-null ``key``, the whole row that is latest by ``order`` (a total order)."""
    packed = F.struct(*[F.col(c) for c in columns])
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(packed, order).alias("_latest"))
        .select(key, *[F.col(f"_latest.{c}").alias(c) for c in columns])
    )


def order_nulls_last(value: Column, pos: str = POS) -> Column:
    """Ascending order on ``value`` with nulls after every value, ties by position."""
    return F.struct(value.isNull().alias("null_last"), value.alias("value"), F.col(pos).alias("pos"))
