"""How likely pending referrals are to succeed, learned from those that ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refwatch.plans.clean import clean_referrals
from refwatch.plans.state import current_versions
from refwatch.session import materialize
from refwatch.sources.tables import AuditTables, read_tables

PENDING, SUCCESSFUL, FAILED = "Menunggu", "Berhasil", "Tidak Berhasil"
#: What is known of a referral, the most telling first.
FACTS = ("has_reward", "has_transaction", "has_referrer", "source")
#: Ended referrals are dealt into so many parts; each part's own values are learned from the others.
PARTS = 10
#: A share among few referrals is drawn towards the share among those alike in one fact less, as if so many more had it.
WEIGHT = 10.0


def success_rates(cells: DataFrame) -> DataFrame:
    """The estimated ``success_probability`` for each row of ``cells``: referrals counted by ``part`` and FACTS.

    The rate of a cell starts from one half and is refined fact by fact, by the successes among the ended referrals of
    all other parts that are alike in the facts so far. Facts that nobody shared change nothing.
    """
    others = F.array_except(F.sequence(F.lit(0), F.lit(PARTS)), F.array("part"))
    seen = cells.where("ended > 0").withColumn("part", F.explode(others))
    rates = cells.select("part", *FACTS, F.lit(0.5).alias("success_probability"))
    for known in range(len(FACTS) + 1):
        alike = ["part", *FACTS[:known]]
        counts = seen.groupBy(*alike).agg(F.sum("ended").alias("n"), F.sum("succeeded").alias("s"))
        refined = (F.coalesce("s", F.lit(0)) + WEIGHT * F.col("success_probability")) / (F.coalesce("n", F.lit(0)) + WEIGHT)
        rates = rates.join(counts, alike, "left").withColumn("success_probability", refined).drop("n", "s")
    return rates


def outlook_of(tables: AuditTables) -> DataFrame:
    """Every pending or ended referral with its chance to succeed.

    An ended referral's own value is learned from other parts of the data, so it shows how good the estimates are.
    Only counts per combination of facts are learned from, so one referrer or source may hold most referrals.
    """
    status = tables.user_referral_statuses.select(F.col("id").alias("user_referral_status_id"), F.col("description").alias("referral_status"))
    referrals = current_versions(clean_referrals(tables.user_referrals)).join(
        status.where(F.col("referral_status").isin(PENDING, SUCCESSFUL, FAILED)).distinct(), "user_referral_status_id"
    )
    sources = tables.user_referrals.where("referral_id is not null").groupBy("referral_id").agg(F.min(F.lower(F.trim("referral_source"))).alias("source"))
    own_part = F.pmod(F.xxhash64("referral_id"), F.lit(PARTS)).cast("int")
    facts = materialize(
        referrals.join(sources, "referral_id").select(
            "referral_id", "referral_status",
            F.when(F.col("referral_status") == PENDING, PARTS).otherwise(own_part).alias("part"),
            F.col("referral_reward_id").isNotNull().alias("has_reward"),
            F.col("transaction_id").isNotNull().alias("has_transaction"),
            F.col("referrer_id").isNotNull().alias("has_referrer"),
            F.coalesce("source", F.lit("")).alias("source"),
        )
    )
    cells = materialize(
        facts.groupBy("part", *FACTS).agg(F.count_if(F.col("referral_status") != PENDING).alias("ended"), F.count_if(F.col("referral_status") == SUCCESSFUL).alias("succeeded"))
    )
    return facts.join(materialize(success_rates(cells)), ["part", *FACTS]).select("referral_id", "referral_status", "success_probability")


def pending_referral_outlook(spark: SparkSession, path: str) -> DataFrame:
    """The chance of each pending referral to succeed, to plan for rewards still to come."""
    return outlook_of(read_tables(spark, path))
