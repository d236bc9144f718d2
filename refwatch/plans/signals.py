"""Fraud signals over the cleaned referrals: shared phones, bursts, payment lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refwatch.functions.time import DEFAULT_ZONE, localize_instant
from refwatch.operators.joins import left_lookup
from refwatch.plans.clean import clean_leads, clean_members, clean_transactions
from refwatch.plans.enrich import referrals_by_id, source_category
from refwatch.plans.state import lead_state, member_state
from refwatch.sources.tables import AuditTables, read_tables

# Relative error of the quantile sketch: 1 / LAG_QUANTILE_ACCURACY of the group size.
LAG_QUANTILE_ACCURACY = 10_000
_MICROS_PER_HOUR = 3_600_000_000.0


def shared_phone_referrals(spark: SparkSession, path: str) -> DataFrame:
    """Referee phone numbers used by two or more distinct referees."""
    refs = referrals_by_id(read_tables(spark, path).user_referrals)
    usable = refs.filter(F.col("referee_phone").isNotNull() & F.col("referee_id").isNotNull())
    per_phone = usable.groupBy("referee_phone").agg(
        F.count_distinct("referee_id").alias("referees"),
        F.count(F.lit(1)).alias("referrals"),
        F.count_distinct("referrer_id").alias("referrers"),
    )
    return per_phone.filter(F.col("referees") >= 2)


def referral_bursts_of(tables: AuditTables, n: int = 10) -> DataFrame:
    refs = referrals_by_id(tables.user_referrals).filter(F.col("referrer_id").isNotNull())
    members = member_state(clean_members(tables.user_logs))
    df = left_lookup(refs, members, "referrer_id", "user_id", ["timezone_homeclub"], salt_nulls=False)
    zone = F.coalesce(F.col("timezone_homeclub"), F.lit(DEFAULT_ZONE))
    day = F.to_date(localize_instant("referral_at", zone))
    return (
        df.groupBy("referrer_id", day.alias("day"))
        .agg(F.count(F.lit(1)).alias("referrals"), F.count_distinct("referee_id").alias("referees"))
        .filter(F.col("referrals") >= n)
    )


def referral_bursts(spark: SparkSession, path: str, n: int = 10) -> DataFrame:
    """Referrers with at least ``n`` referrals on one local day (in their home club's zone)."""
    return referral_bursts_of(read_tables(spark, path), n)


def payment_pairs(tables: AuditTables) -> DataFrame:
    """Every (cleaned referral, matching cleaned transaction) pair with its lag in hours
    on true instants and the referral's source category."""
    refs = referrals_by_id(tables.user_referrals)
    leads = lead_state(clean_leads(tables.lead_log))
    refs = left_lookup(refs, leads, "referee_id", "lead_id", ["source_category"], salt_nulls=True)
    tx = clean_transactions(tables.paid_transactions).select("transaction_id", "_transaction_utc")
    pairs = refs.filter(F.col("transaction_id").isNotNull()).join(tx, "transaction_id")
    lag = (F.unix_micros("_transaction_utc") - F.unix_micros("referral_at")) / F.lit(_MICROS_PER_HOUR)
    return pairs.select(
        source_category(F.col("referral_source"), F.col("source_category")).alias("referral_source_category"),
        lag.alias("lag_hours"),
    )


def referral_payment_lag(spark: SparkSession, path: str) -> DataFrame:
    """Referral-to-payment lag (hours) per source category: count, negatives, min, max, mean."""
    pairs = payment_pairs(read_tables(spark, path))
    return pairs.groupBy("referral_source_category").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("lag_hours") < 0).alias("negative"),
        F.min("lag_hours").alias("min_lag"),
        F.max("lag_hours").alias("max_lag"),
        F.avg("lag_hours").alias("mean_lag"),
    )


def approx_lag_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the payment lag per source category.

    ``percentile_approx`` keeps a mergeable sketch per group, so a group of any
    size is summarised without gathering its rows; each value returned is an
    actual lag whose rank is within 1 / LAG_QUANTILE_ACCURACY of the exact one.
    """
    pairs = payment_pairs(read_tables(spark, path))
    q = F.percentile_approx("lag_hours", [0.5, 0.9, 0.99], LAG_QUANTILE_ACCURACY)
    return pairs.groupBy("referral_source_category").agg(F.count(F.lit(1)).alias("pairs"), q.alias("_q")).select(
        "referral_source_category", "pairs",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )
