"""Scanning the seven input tables with their stored position.

File order carries meaning for the audit ("the last row in the file"), so
every scan captures a position column ``_pos`` = struct(file, row): the
file's path and the row's index inside it. Comparing positions orders rows by
file path, then row, which is the stored order. The position comes from the
Parquet scan's hidden ``_metadata`` column, so it costs no shuffle and does not
block filter pushdown or column pruning.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refwatch.schemas import INPUT_SCHEMAS

POS = "_pos"


def scan_position() -> Column:
    """Stored position of each scanned row: struct(file path, row index)."""
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one input table ``{path}/{name}.parquet`` with its declared schema and ``_pos``.

    The table may be a single file or a folder of files, also nested in
    arrival-batch folders; files are ordered by their full path.
    """
    return read_files(spark, name, [f"{path.rstrip('/')}/{name}.parquet"])


def read_files(spark: SparkSession, name: str, files: list[str]) -> DataFrame:
    """Read the given files (or folders) of table ``name`` with ``_pos``."""
    reader = spark.read.schema(INPUT_SCHEMAS[name]).option("recursiveFileLookup", "true")
    return reader.parquet(*files).withColumn(POS, scan_position())


@dataclass(frozen=True)
class AuditTables:
    """The seven raw input tables, each with a ``_pos`` column."""

    user_referrals: DataFrame
    user_referral_statuses: DataFrame
    referral_rewards: DataFrame
    user_logs: DataFrame
    paid_transactions: DataFrame
    user_referral_logs: DataFrame
    lead_log: DataFrame

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(f.name, getattr(self, f.name)) for f in fields(self)]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_table(self, name: str, df: DataFrame) -> "AuditTables":
        return replace(self, **{name: df})

    @property
    def spark(self) -> SparkSession:
        return self.user_referrals.sparkSession


def read_tables(spark: SparkSession, path: str) -> AuditTables:
    """Read all seven input tables from the folder ``path``."""
    return AuditTables(**{name: read_table(spark, path, name) for name in INPUT_SCHEMAS})


def positioned(df: DataFrame, row: str, file: str = "") -> DataFrame:
    """Give a frame that was not scanned from files (a test frame, a stream batch)
    a ``_pos`` column: its stored order is the integer column ``row``."""
    return df.withColumn(POS, F.struct(F.lit(file).alias("file"), F.col(row).cast("long").alias("row")))
