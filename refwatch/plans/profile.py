"""Column profiles of the raw tables and the report's data dictionary.

A table's profile is one aggregation over the table: null counts with
``count_if`` and exact distinct counts with ``count_distinct`` (which Spark
plans as one expanded aggregation for all columns), reshaped into one row
per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refwatch.plans.quality import union_all
from refwatch.schemas import REPORT, REPORT_DESCRIPTIONS
from refwatch.session import materialize, stable_output
from refwatch.sources.tables import POS, AuditTables, read_tables

# Relative standard deviation of the distinct-count sketch.
APPROX_DISTINCT_RSD = 0.01


def comparable(data: DataFrame) -> DataFrame:
    """``data`` with floating-point values that compare as numbers: NaN as null, and one zero."""
    floats = [f.name for f in data.schema.fields if f.dataType.simpleString() in ("float", "double")]
    number = lambda c: F.when(~F.isnan(c), c + F.lit(0.0).cast("float"))
    return data.select(*[number(F.col(f"`{c}`")).alias(c) if c in floats else F.col(f"`{c}`") for c in data.columns])


def _profile(name: str, df: DataFrame, measures: dict[str, callable]) -> DataFrame:
    """One row per column of ``df``: table_name, column_name, position, data_type and measures."""
    data = df.drop(POS) if POS in df.columns else df
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(data.columns):
        for m, fn in measures.items():
            aggs.append(fn(F.col(f"`{c}`")).alias(f"_{m}_{i}"))
    one = data.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(data.schema[c].dataType.simpleString()).alias("data_type"),
            *[F.col(f"_{m}_{i}").cast("long").alias(m) for m in measures],
            F.col("_rows").cast("long").alias("rows"),
        )
        for i, c in enumerate(data.columns)
    ])
    return one.select(F.inline(rows))


def _over_tables(tables: AuditTables, measures: dict[str, callable]) -> DataFrame:
    return union_all([_profile(name, df, measures) for name, df in tables.items()])


NULLS = {"null_count": lambda c: F.count_if(c.isNull())}
DISTINCT = {"distinct_count": lambda c: F.count_distinct(c)}


def profile_of(tables: AuditTables) -> DataFrame:
    p = _over_tables(tables, {**NULLS, **DISTINCT})
    return p.select("table_name", "column_name", "position", "data_type", "null_count", "distinct_count")


PROFILE_COLUMNS = ("table_name", "column_name", "position", "data_type", "null_count", "distinct_count")
#: Exact distinct counts expand a row once for each column, so wide tables are profiled so many columns at a time.
COLUMNS_AT_ONCE = 16


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Type, missing cells and exact number of distinct values of every column of any tables, by name.

    NaN counts as missing, 0.0 and -0.0 as one value. Tables without rows give zeros.
    """
    parts = []
    for name, df in tables.items():
        for start in range(0, len(df.columns), COLUMNS_AT_ONCE):
            some = df.select(*[F.col(f"`{c}`") for c in df.columns[start : start + COLUMNS_AT_ONCE]])
            part = _profile(name, comparable(some), {**NULLS, **DISTINCT})
            parts.append(part.withColumn("position", F.col("position") + start).select(*PROFILE_COLUMNS))
    return union_all(parts)


def profile_any_table(spark: SparkSession, path: str, names: tuple[str, ...] = ("customer", "orders", "lineitem", "events")) -> DataFrame:
    """Profile the tables ``{path}/{name}.parquet``, whatever their columns; one profile per table is written as CSV
    under the output folder when one is configured."""
    profile = profile_tables({name: spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet") for name in names})
    return _written(profile, stable_output(spark, "profile_any_table"))


def _written(profile: DataFrame, target: str | None) -> DataFrame:
    if target is None:
        return profile
    profile = materialize(profile)  # written and returned: computed once
    profile.write.mode("overwrite").partitionBy("table_name").option("header", True).csv(target)
    return profile


def null_count_profile(spark: SparkSession, path: str) -> DataFrame:
    """Null cells per column of the seven raw tables, with the table's row count."""
    return _over_tables(read_tables(spark, path), NULLS).select("table_name", "column_name", "null_count", "rows")


def distinct_count_profile(spark: SparkSession, path: str) -> DataFrame:
    """Exact distinct non-null values per column of the seven raw tables."""
    return _over_tables(read_tables(spark, path), DISTINCT).select("table_name", "column_name", "distinct_count")


def _canonical_text(df: DataFrame, c: str) -> Column:
    """A column's value as text that is equal exactly when the values are equal;
    timestamps as epoch microseconds so that instants compare as instants."""
    t = df.schema[c].dataType.simpleString()
    col = F.col(c)
    if t in ("timestamp", "timestamp_ntz"):
        col = F.unix_micros(col) if t == "timestamp" else F.unix_micros(col.cast("timestamp"))
    return col.cast("string")


def _value_pairs(name: str, df: DataFrame) -> DataFrame:
    """A table unpivoted into narrow (table_name, column_name, value) rows."""
    data = df.drop(POS) if POS in df.columns else df
    return data.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), _canonical_text(data, c).alias("value")) for c in data.columns
        ])).alias("p")
    ).select(F.lit(name).alias("table_name"), "p.column_name", "p.value")


def approx_distinct_of(tables: AuditTables) -> DataFrame:
    """HyperLogLog++ distinct estimates for every column of every table.

    All tables are unpivoted into narrow (table, column, value) pairs and one
    aggregation keeps one sketch per (table, column) group, so the plan holds a
    single sketch buffer however many columns there are.
    """
    pairs = union_all([_value_pairs(name, df) for name, df in tables.items()])
    est = pairs.groupBy("table_name", "column_name").agg(
        F.approx_count_distinct("value", APPROX_DISTINCT_RSD).alias("approx")
    )
    columns = tables.spark.createDataFrame(
        [(name, c) for name, df in tables.items() for c in df.columns if c != POS], "table_name string, column_name string"
    )
    # The column list is a fixed, small table (one row per input column).
    return F.broadcast(columns).join(est, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", F.coalesce(F.col("approx"), F.lit(0)).cast("long").alias("approx_distinct")
    )


def approx_distinct_profile(spark: SparkSession, path: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per column (1 % relative deviation)."""
    return approx_distinct_of(read_tables(spark, path))


def table_profile(spark: SparkSession, path: str) -> DataFrame:
    """Type, null count and exact distinct count of every raw column; one profile
    per table is written under the output folder when one is configured."""
    return _written(profile_of(read_tables(spark, path)), stable_output(spark, "table_profile"))


def dictionary_of(spark: SparkSession, schema=REPORT) -> DataFrame:
    """The report's data dictionary, derived from its schema (one row per column)."""
    rows = [
        (f.name, f.dataType.simpleString(), *REPORT_DESCRIPTIONS.get(f.name, ("", "")))
        for f in schema.fields
    ]
    return spark.createDataFrame(rows, "column_name string, data_type string, description string, example string")


def data_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Data dictionary of the report as produced from ``path``: the column types are
    read from the report plan itself, so they cannot drift from the data."""
    from refwatch.plans.enrich import enrich
    from refwatch.plans.report import report_view
    from refwatch.plans.rules import judge

    # The judged plan is only analysed, never run, to read the column types.
    judged = judge(enrich(read_tables(spark, path))).withColumn("referral_details_id", F.lit(0).cast("long"))
    schema = report_view(judged).schema
    out = dictionary_of(spark, schema)
    target = stable_output(spark, "data_dictionary")
    if target is not None:
        out.coalesce(1).write.mode("overwrite").option("header", True).csv(target)
    return out
