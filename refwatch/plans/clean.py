"""Cleaning of the seven input tables.

Cleaning title-cases four free-text columns, removes rows repeated in every
column (keeping each distinct row at the position of its first copy) and
shows three time columns in their row's own zone. Rows are never dropped for
being odd: rows sharing a key but differing anywhere are all kept.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refwatch.functions.text import title_case
from refwatch.functions.time import date_at_utc_midnight, localize, localize_instant
from refwatch.operators.rows import distinct_first
from refwatch.schemas import TABLE_NAMES
from refwatch.session import stable_output
from refwatch.sources.tables import POS, AuditTables, read_tables

# Columns title-cased during cleaning, per table.
TITLE_CASED: dict[str, tuple[str, ...]] = {
    "user_referrals": ("referee_name",),
    "user_logs": ("name",),
    "paid_transactions": ("transaction_status", "transaction_type"),
}


def title_cased(name: str, df: DataFrame) -> DataFrame:
    """The raw table with its cleaning title-case applied."""
    cols = TITLE_CASED.get(name, ())
    return df.withColumns({c: title_case(c) for c in cols}) if cols else df


def deduplicated(name: str, df: DataFrame) -> DataFrame:
    """Title-cased, whole-row distinct, at first copy; times not yet localised."""
    return distinct_first(title_cased(name, df))


def clean_referrals(df: DataFrame) -> DataFrame:
    """user_referrals: title-cased referee names, distinct rows; times stay UTC instants."""
    return deduplicated("user_referrals", df)


def clean_transactions(df: DataFrame) -> DataFrame:
    """paid_transactions: title-cased status and type, distinct rows, transaction_at
    as wall-clock time in the payment's zone (UTC wall clock for a null zone).

    ``_transaction_utc`` keeps the stored instant for jobs that need true time.
    """
    d = deduplicated("paid_transactions", df)
    return d.withColumns(
        {
            "_transaction_utc": F.col("transaction_at"),
            "transaction_at": localize_instant("transaction_at", "timezone_transaction"),
        }
    )


def clean_members(df: DataFrame) -> DataFrame:
    """user_logs: title-cased names, distinct rows, expiry date at 00:00 UTC shown
    in the home club's zone as ``membership_expired_at``."""
    d = deduplicated("user_logs", df)
    expiry = localize(date_at_utc_midnight("membership_expired_date"), "timezone_homeclub")
    return d.select(
        "id", "user_id", "name", "phone_number", "homeclub", "timezone_homeclub",
        expiry.alias("membership_expired_at"), "is_deleted", POS,
    )


def clean_leads(df: DataFrame) -> DataFrame:
    """lead_log: distinct rows, created_at shown in the lead's zone."""
    d = deduplicated("lead_log", df)
    return d.withColumn("created_at", localize_instant("created_at", "timezone_location"))


def clean_referral_logs(df: DataFrame) -> DataFrame:
    """user_referral_logs: distinct rows, values unchanged."""
    return deduplicated("user_referral_logs", df)


def clean_statuses(df: DataFrame) -> DataFrame:
    return deduplicated("user_referral_statuses", df)


def clean_rewards(df: DataFrame) -> DataFrame:
    return deduplicated("referral_rewards", df)


@dataclass(frozen=True)
class CleanTables:
    """The seven cleaned tables, each still carrying ``_pos``."""

    user_referrals: DataFrame
    user_referral_statuses: DataFrame
    referral_rewards: DataFrame
    user_logs: DataFrame
    paid_transactions: DataFrame
    user_referral_logs: DataFrame
    lead_log: DataFrame

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


def clean(tables: AuditTables) -> CleanTables:
    """Clean all seven tables (lazily)."""
    return CleanTables(
        user_referrals=clean_referrals(tables.user_referrals),
        user_referral_statuses=clean_statuses(tables.user_referral_statuses),
        referral_rewards=clean_rewards(tables.referral_rewards),
        user_logs=clean_members(tables.user_logs),
        paid_transactions=clean_transactions(tables.paid_transactions),
        user_referral_logs=clean_referral_logs(tables.user_referral_logs),
        lead_log=clean_leads(tables.lead_log),
    )


def visible(df: DataFrame) -> DataFrame:
    """Drop the position and helper columns (names starting with '_')."""
    return df.select(*[c for c in df.columns if not c.startswith("_")])


def write_clean_tables(cleaned: CleanTables, path: str) -> None:
    """Write each cleaned table to ``{path}/{table}``, replacing earlier output."""
    for name, df in cleaned.items():
        visible(df).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{name}")


# Jobs over a folder of input tables -------------------------------------------------


def clean_user_referrals(spark: SparkSession, path: str) -> DataFrame:
    """Cleaned referral table; written under the output folder when one is configured."""
    out = visible(clean_referrals(read_tables(spark, path).user_referrals))
    return _write_if_configured(spark, "clean_user_referrals", out)


def clean_paid_transactions(spark: SparkSession, path: str) -> DataFrame:
    out = visible(clean_transactions(read_tables(spark, path).paid_transactions))
    return _write_if_configured(spark, "clean_paid_transactions", out)


def clean_user_logs(spark: SparkSession, path: str) -> DataFrame:
    out = visible(clean_members(read_tables(spark, path).user_logs))
    return _write_if_configured(spark, "clean_user_logs", out)


def clean_lead_log(spark: SparkSession, path: str) -> DataFrame:
    out = visible(clean_leads(read_tables(spark, path).lead_log))
    return _write_if_configured(spark, "clean_lead_log", out)


def clean_user_referral_logs(spark: SparkSession, path: str) -> DataFrame:
    out = visible(clean_referral_logs(read_tables(spark, path).user_referral_logs))
    return _write_if_configured(spark, "clean_user_referral_logs", out)


def _write_if_configured(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` to the job's output folder, if configured, and return the written table."""
    target = stable_output(spark, name)
    if target is None:
        return df
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def clean_tables(spark: SparkSession, path: str) -> DataFrame:
    """Clean all seven tables in one job and write them when an output folder is
    configured. Returns one row per table: its name and cleaned row count."""
    cleaned = clean(read_tables(spark, path))
    target = stable_output(spark, "clean_tables")
    if target is not None:
        write_clean_tables(cleaned, target)
        parts = [
            spark.read.parquet(f"{target}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), "rows"
            )
            for name in TABLE_NAMES
        ]
    else:
        parts = [
            df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
            for name, df in cleaned.items()
        ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_row_counts_of(tables: AuditTables) -> DataFrame:
    """Rows before and after whole-row de-duplication (after cleaning's title-case)."""
    parts = []
    for name, df in tables.items():
        data = title_cased(name, df.drop(POS))
        copies = data.groupBy(*data.columns).agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(
            copies.agg(
                F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
            ).select(
                F.lit(name).alias("table_name"),
                F.col("rows").cast("long").alias("rows"),
                F.col("distinct_rows").cast("long").alias("distinct_rows"),
                (F.col("rows") - F.col("distinct_rows")).cast("long").alias("removed"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_row_counts(spark: SparkSession, path: str) -> DataFrame:
    return distinct_row_counts_of(read_tables(spark, path))
