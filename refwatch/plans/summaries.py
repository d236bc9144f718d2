"""Dashboard figures over the audit report and the cleaned referrals.

All of them are grouped aggregations with map-side combining, so a hot group
(one member refers a tenth of all referrals) reaches the shuffle as one
partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refwatch.operators.joins import left_lookup
from refwatch.plans.clean import clean_leads, clean_statuses
from refwatch.plans.enrich import LEAD_SOURCE, referrals_by_id
from refwatch.plans.report import report_rows
from refwatch.plans.state import lead_state
from refwatch.sources.tables import read_tables



def _invalid():
    return ~F.col("is_business_logic_valid")


def _month(col: str = "referral_at"):
    return F.date_format(F.col(col), "yyyy-MM")


def _sum_or_zero(cond, value: str = "num_reward_days"):
    return F.coalesce(F.sum(F.when(cond, F.col(value))), F.lit(0.0))


def invalid_rate_by_source_of(report: DataFrame) -> DataFrame:
    return (
        report.groupBy("referral_source", "referral_source_category")
        .agg(F.count(F.lit(1)).alias("referrals"), F.count_if(_invalid()).alias("invalid"))
        .withColumn("invalid_share", F.col("invalid") / F.col("referrals"))
    )


def invalid_rate_by_source(spark: SparkSession, path: str) -> DataFrame:
    """Share of suspect referrals per referral source and source category."""
    return invalid_rate_by_source_of(report_rows(read_tables(spark, path)))


def monthly_verdict_trend_of(report: DataFrame) -> DataFrame:
    return report.groupBy(_month().alias("month")).agg(
        F.count(F.lit(1)).alias("referrals"),
        F.count_if(F.col("is_business_logic_valid")).alias("valid"),
        F.count_if(_invalid()).alias("invalid"),
        _sum_or_zero(F.col("is_business_logic_valid")).alias("reward_days_valid"),
        _sum_or_zero(_invalid()).alias("reward_days_invalid"),
    )


def monthly_verdict_trend(spark: SparkSession, path: str) -> DataFrame:
    """Referrals, valid and suspect counts and reward days per local referral month."""
    return monthly_verdict_trend_of(report_rows(read_tables(spark, path)))


def club_verdict_summary_of(report: DataFrame) -> DataFrame:
    return report.groupBy("referrer_homeclub").agg(
        F.count(F.lit(1)).alias("referrals"),
        F.count_if(_invalid()).alias("invalid"),
        F.count_distinct("referrer_id").alias("referrers"),
        F.coalesce(F.sum("num_reward_days"), F.lit(0.0)).alias("reward_days"),
    )


def club_verdict_summary(spark: SparkSession, path: str) -> DataFrame:
    """Per referrer home club: referrals, suspect referrals, distinct referrers, reward days."""
    return club_verdict_summary_of(report_rows(read_tables(spark, path)))


def top_referrers_of(report: DataFrame, k: int = 100) -> DataFrame:
    counts = report.filter(F.col("referrer_id").isNotNull()).groupBy("referrer_id").agg(
        F.count_if(F.col("is_business_logic_valid")).alias("valid_referrals"),
        F.count_if(_invalid()).alias("invalid_referrals"),
    )
    # orderBy + limit plans as a per-partition top-k followed by one merge of k rows per task.
    top = counts.orderBy(F.col("valid_referrals").desc(), F.col("referrer_id").asc()).limit(k)
    # The rank window runs over the k rows left after the limit.
    by_rank = Window.orderBy(F.col("valid_referrals").desc(), F.col("referrer_id").asc())
    ranked = top.withColumn("rank", F.row_number().over(by_rank).cast("int"))
    return ranked.select("rank", "referrer_id", "valid_referrals", "invalid_referrals")


def top_referrers(spark: SparkSession, path: str) -> DataFrame:
    """The 100 referrers with the most valid referrals, with their suspect counts."""
    return top_referrers_of(report_rows(read_tables(spark, path)))


def reward_days_liability_of(report: DataFrame) -> DataFrame:
    rewarded = report.filter(F.col("num_reward_days") > 0)
    return rewarded.groupBy("referrer_homeclub", _month().alias("month")).agg(
        F.count(F.lit(1)).alias("rewarded"),
        _sum_or_zero(F.col("is_business_logic_valid")).alias("days_valid"),
        _sum_or_zero(_invalid()).alias("days_invalid"),
    )


def reward_days_liability(spark: SparkSession, path: str) -> DataFrame:
    """Reward days owed per club and month, on valid and on suspect referrals."""
    return reward_days_liability_of(report_rows(read_tables(spark, path)))


SUMMARY_DIMENSIONS = ("referral_status", "referral_source_category", "referrer_homeclub", "referral_month")


def report_summary_of(report: DataFrame) -> DataFrame:
    """A row per dimension and value (nulls their own group), from one aggregation
    over (dimension, value) pairs."""
    base = report.select(
        "referral_status", "referral_source_category", "referrer_homeclub",
        _month().alias("referral_month"), "is_business_logic_valid", "num_reward_days",
    )
    # Each row is expanded once per dimension (four narrow rows), then aggregated.
    pairs = base.select(
        F.explode(
            F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in SUMMARY_DIMENSIONS])
        ).alias("g"),
        "is_business_logic_valid",
        "num_reward_days",
    )
    return pairs.groupBy(F.col("g.dimension").alias("dimension"), F.col("g.value").alias("value")).agg(
        F.count(F.lit(1)).alias("referrals"),
        F.count_if(_invalid()).alias("invalid"),
        F.sum("num_reward_days").alias("reward_days"),
    )


def report_summary(spark: SparkSession, path: str) -> DataFrame:
    """Dashboard figures by status, source category, home club and referral month."""
    return report_summary_of(report_rows(read_tables(spark, path)))


def lead_conversion_summary(spark: SparkSession, path: str) -> DataFrame:
    """How referrals of leads end: by lead category, lead status and referral status."""
    t = read_tables(spark, path)
    refs = referrals_by_id(t.user_referrals).filter(F.col("referral_source") == F.lit(LEAD_SOURCE))
    leads = lead_state(clean_leads(t.lead_log))
    df = left_lookup(refs, leads, "referee_id", "lead_id", ["source_category", "current_status"], salt_nulls=True)
    df = left_lookup(df, clean_statuses(t.user_referral_statuses), "user_referral_status_id", "id", ["description"])
    return df.groupBy("source_category", "current_status", "description").agg(F.count(F.lit(1)).alias("referrals"))
