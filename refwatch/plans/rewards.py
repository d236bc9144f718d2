"""Reward accounts of members, and what waiving conditions of an earned reward would cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refwatch.operators.temporal import with_running
from refwatch.plans.enrich import enrich
from refwatch.plans.rules import judge
from refwatch.sources.tables import AuditTables, read_tables


def reward_statement_of(tables: AuditTables) -> DataFrame:
    """Each member's earned rewards in time order, with running totals of reward days and of days not granted yet.

    A reward counts once per referral, however many report rows repeat it.
    """
    earned = judge(enrich(tables)).where("rule = 'R1'").groupBy("referrer_id", "referral_id").agg(
        F.min("referral_at").alias("referral_at"), F.max("reward_days").alias("reward_days"), F.bool_or("reward_granted").alias("is_reward_granted")
    )
    open_days = F.when(F.col("is_reward_granted"), F.lit(0.0)).otherwise(F.col("reward_days"))
    totals = {"entry": F.lit(1).cast("long"), "total_days": F.col("reward_days"), "open_days": open_days}
    return with_running(earned, "referrer_id", ["referral_at", "referral_id"], totals).select(
        "referrer_id", "entry", "referral_id", "referral_at", "reward_days", "is_reward_granted", "total_days", "open_days"
    )


def member_reward_statement(spark: SparkSession, path: str) -> DataFrame:
    return reward_statement_of(read_tables(spark, path))


#: Conditions of an earned reward that can be waived, in the order in which a set of them is named.
WAIVABLE = (
    "is_successful", "has_transaction", "is_paid", "is_new", "referrer_active", "membership_valid", "transaction_after_referral", "same_month",
)


def rule_relaxation_of(tables: AuditTables) -> DataFrame:
    """Rewards and reward days that would be owed if a set of conditions were waived, for every set.

    Report rows with a reward are counted once by the conditions that they fail; each count then goes to all sets
    that waive at least those. There are as many of both as sets, whatever the number of referrals.
    """
    sets = 1 << len(WAIVABLE)
    failed = sum((F.when(F.col(c), 0).otherwise(1 << at) for at, c in enumerate(WAIVABLE)), F.lit(0))
    counts = judge(enrich(tables)).where("has_reward").groupBy(failed.alias("failed")).agg(
        F.count(F.lit(1)).alias("rewards"), F.sum("reward_days").alias("reward_days")
    )
    owed = counts.withColumn("waived", F.explode(F.sequence(F.lit(0), F.lit(sets - 1)))).where(F.col("waived").bitwiseAND(F.col("failed")) == F.col("failed"))
    none = tables.spark.range(sets).select(F.lit(0).cast("long").alias("rewards"), F.lit(0.0).alias("reward_days"), F.col("id").cast("int").alias("waived"))
    total = owed.drop("failed").unionByName(none).groupBy("waived").agg(F.sum("rewards").alias("rewards"), F.sum("reward_days").alias("reward_days"))
    names = F.concat_ws(",", *[F.when(F.col("waived").bitwiseAND(F.lit(1 << at)) != 0, F.lit(c)) for at, c in enumerate(WAIVABLE)])
    return total.select(names.alias("waived"), "rewards", "reward_days")


def reward_rule_relaxation(spark: SparkSession, path: str) -> DataFrame:
    return rule_relaxation_of(read_tables(spark, path))
