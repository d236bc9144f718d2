"""Field-level jobs: how single values are displayed or parsed by the audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refwatch.functions.text import title_case
from refwatch.functions.time import DEFAULT_ZONE, localize, parse_iso_instant
from refwatch.plans.clean import clean_rewards, clean_transactions
from refwatch.plans.enrich import reward_lookup
from refwatch.sources.tables import read_tables


def title_case_names(spark: SparkSession, path: str) -> DataFrame:
    """Each distinct non-null referee name and its displayed, title-cased form."""
    names = read_tables(spark, path).user_referrals.select(F.col("referee_name").alias("original"))
    return names.filter(F.col("original").isNotNull()).distinct().withColumn("titled", title_case("original"))


def transaction_local_time(spark: SparkSession, path: str) -> DataFrame:
    """Each distinct payment's stored instant, its time in its own zone, and the
    value the report shows after converting that local time a second time."""
    tx = clean_transactions(read_tables(spark, path).paid_transactions)
    zone = F.coalesce(F.col("timezone_transaction"), F.lit(DEFAULT_ZONE))
    return tx.select(
        "transaction_id",
        "timezone_transaction",
        F.col("_transaction_utc").alias("transaction_at_utc"),
        F.col("transaction_at").alias("local_once"),
        localize(F.col("transaction_at"), zone).alias("report_value"),
    )


def reward_days(spark: SparkSession, path: str) -> DataFrame:
    """Each distinct reward row with its reward value read as a number of days."""
    return reward_lookup(clean_rewards(read_tables(spark, path).referral_rewards))


def parse_time_texts(texts: DataFrame, column: str = "text") -> DataFrame:
    """Distinct time texts and the UTC instants they name; malformed text fails the job."""
    distinct = texts.select(F.col(column).alias("text")).filter(F.col("text").isNotNull()).distinct()
    return distinct.withColumn("parsed", parse_iso_instant("text"))
