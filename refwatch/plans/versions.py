"""Kept versions of the audit's verdicts, and what changed between two of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refwatch.plans.report import verdicts_of
from refwatch.sources.tables import AuditTables


def store_verdicts(tables: AuditTables, target: str, version: str) -> DataFrame:
    """Audit ``tables`` and keep each report row's rule and verdict as ``version`` of the table at ``target``.

    A version is a folder of its own and is never written twice, so earlier ones stay readable.
    """
    verdicts_of(tables).write.mode("error").parquet(f"{target.rstrip('/')}/version={version}")
    return read_verdicts(tables.spark, target, version)


def read_verdicts(spark: SparkSession, target: str, version: str) -> DataFrame:
    return spark.read.parquet(f"{target.rstrip('/')}/version={version}")


def verdict_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Referrals in both versions that other rules decide in the later one.

    A referral's rules are those of all its report rows; it is valid if every row is.
    """

    def per_referral(verdicts: DataFrame, when: str) -> DataFrame:
        rules = F.array_join(F.sort_array(F.collect_set("rule")), ",")  # eight rules at most
        return verdicts.where("referral_id is not null").groupBy("referral_id").agg(
            rules.alias(f"{when}_rules"), F.bool_and("is_business_logic_valid").alias(f"{when}_valid")
        )

    both = per_referral(earlier, "earlier").join(per_referral(later, "later"), "referral_id")
    return both.where("earlier_rules != later_rules").select("referral_id", "earlier_rules", "later_rules", "earlier_valid", "later_valid")
