"""Rewards granted in the event log, against the payments that they and their referrals name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refwatch.plans.clean import clean_referral_logs, title_cased
from refwatch.plans.rules import PAID
from refwatch.sources.tables import AuditTables, read_tables


def reconciliation_of(tables: AuditTables) -> DataFrame:
    """One row per referral and payment named by granted rewards, with what the referral itself names.

    The other tables only answer whether a match exists: each is reduced to its distinct keys before the join, so
    repeated referrals and payments multiply nothing.
    """
    grants = clean_referral_logs(tables.user_referral_logs).where("is_reward_granted").groupBy(
        "user_referral_id", "source_transaction_id"
    ).agg(F.count(F.lit(1)).alias("grants"), F.min("created_at").alias("first_granted_at"))
    referrals = tables.user_referrals
    known = referrals.select(F.col("referral_id").alias("_referral")).distinct()
    named = referrals.select(F.col("referral_id").alias("_named_by"), F.col("transaction_id").alias("_named")).where("_named is not null").distinct()
    paid = title_cased("paid_transactions", tables.paid_transactions).where(F.col("transaction_status") == PAID)
    paid = paid.select(F.col("transaction_id").alias("_paid")).distinct()
    found = (
        grants.join(known, F.col("user_referral_id") == F.col("_referral"), "left")
        .join(named, (F.col("user_referral_id") == F.col("_named_by")) & (F.col("source_transaction_id") == F.col("_named")), "left")
        .join(paid, F.col("source_transaction_id") == F.col("_paid"), "left")
    )
    outcome = (
        F.when(F.col("_referral").isNull(), "unknown_referral").when(F.col("source_transaction_id").isNull(), "no_payment")
        .when(F.col("_named").isNotNull(), "same_payment").otherwise("other_payment")
    )
    return found.select(
        "user_referral_id", "source_transaction_id", "grants", "first_granted_at", outcome.alias("outcome"), F.col("_paid").isNotNull().alias("is_paid")
    )


def reward_payment_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    return reconciliation_of(read_tables(spark, path))
