"""Which columns of undocumented tables refer to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from refwatch.plans.quality import union_all
from refwatch.schemas import TABLE_NAMES
from refwatch.session import materialize


def column_values(name: str, df: DataFrame, first: int) -> tuple[DataFrame, list[tuple[str, str]]]:
    """The distinct values of the integer and text columns of ``df`` with the number of distinct rows that hold each.

    Columns are numbered from ``first`` on. Numbers and text are told apart by ``is_text``.
    """
    fields = [f for f in df.schema.fields if isinstance(f.dataType, (IntegralType, StringType))]
    cells = [
        F.struct(F.lit(first + at).alias("column"), F.lit(isinstance(f.dataType, StringType)).alias("is_text"), F.col(f"`{f.name}`").cast("string").alias("value"))
        for at, f in enumerate(fields)
    ]
    rows = df.distinct().select(F.explode(F.array(*cells)).alias("cell")).select("cell.*") if cells else None
    found = rows.where("value is not null").groupBy("is_text", "value", "column").agg(F.count("*").alias("rows")) if cells else None
    return found, [(name, f.name) for f in fields]


def shared_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Every ordered pair of different columns, of one table or of two, that have a value in common.

    ``from_values`` counts the distinct values of ``from_column``, ``shared_values`` those that ``to_column`` holds too, and
    ``max_rows`` is the greatest number of distinct rows of ``to_table`` with the same shared value: above 1, a join
    over the two columns multiplies rows. Integers compare by number, text exactly; nulls are never shared.

    Each value meets the columns that hold it, never the rows: a value in a third of all rows is one number a column
    by then, so the pairs made for a value are bounded by the number of columns.
    """
    columns, parts = [], []
    for name, df in tables.items():
        found, named = column_values(name, df, len(columns))
        columns += named
        parts += [found] if found is not None else []
    spark = next(iter(tables.values())).sparkSession
    names = spark.createDataFrame([(at, *c) for at, c in enumerate(columns)], "at int, table string, column string")
    if not parts:
        parts = [spark.createDataFrame([], "is_text boolean, value string, column int, rows long")]
    holders = union_all(parts).groupBy("is_text", "value").agg(F.collect_list(F.struct("column", "rows")).alias("holders"))
    pairs = holders.select(F.explode("holders").alias("f"), "holders").select("f", F.explode("holders").alias("t"))
    counts = materialize(
        pairs.groupBy(F.col("f.column").alias("f"), F.col("t.column").alias("t")).agg(F.count("*").alias("shared_values"), F.max("t.rows").alias("max_rows"))
    )
    # A column shares all of its values with itself.
    own = counts.where("f = t").select("f", F.col("shared_values").alias("from_values"))
    named = lambda side: names.select(F.col("at").alias(side[0]), F.col("table").alias(f"{side}_table"), F.col("column").alias(f"{side}_column"))
    return counts.where("f != t").join(own, "f").join(named("from"), "f").join(named("to"), "t").select(
        "from_table", "from_column", "to_table", "to_column", "from_values", "shared_values", "max_rows"
    )


def join_key_discovery(spark: SparkSession, path: str, names: tuple[str, ...] = (*TABLE_NAMES, "user_log_times")) -> DataFrame:
    """Possible join keys among the tables ``{path}/{name}.parquet``, with how completely they match."""
    return shared_columns({name: spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet") for name in names})
