"""Manual-review support: a reproducible audit sample and a learned anomaly score."""

from __future__ import annotations

from math import log2

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refwatch.plans.enrich import enrich
from refwatch.plans.report import audit, shown
from refwatch.plans.rules import judge
from refwatch.session import materialize
from refwatch.sources.tables import AuditTables, read_tables

SAMPLE_FRACTION = 0.01
_UNIT = 1 << 53


def sample_rows(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a hash of the row's key and the seed, so the same seed gives
    the same sample however the data is partitioned or re-run.
    """
    u = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(_UNIT)) / F.lit(float(_UNIT))
    return df.filter(u < F.lit(fraction))


def audit_sample(spark: SparkSession, path: str, seed: int = 42, fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """A one-percent Bernoulli sample of report rows for manual review.

    Every row is drawn independently, so every stratum of status and verdict is
    sampled at the same rate.
    """
    columns = ("referral_details_id", "referral_id", "referral_status", "is_business_logic_valid")
    report = audit(read_tables(spark, path), columns).select(*shown(*columns))
    return sample_rows(report, "referral_details_id", fraction, seed)


# Anomaly score ------------------------------------------------------------------------

FEATURES = (
    "referrals", "invalid_share", "referees_per_referral", "phones_per_referee", "reward_days",
    "rewarded_share", "unpaid_share", "early_payment_share", "busiest_day_share",
)


#: Rules that mark a report row as suspect.
SUSPECT = ("r3", "r4", "r5", "r6", "r7", "r8")
#: Features that are shares, in tenths when binned; the others are amounts, binned by powers of two.
SHARES = tuple(f for f in FEATURES if f not in ("referrals", "reward_days"))
#: A referrer with more than this many times the referrals of every other one comes first whatever else it does.
DOMINANT = 10


def referrer_features(tables: AuditTables) -> DataFrame:
    """Per referrer, behaviour features over its judged report rows, and how many of them each suspect rule decided."""
    # Only aggregated, so the judged rows need no numbering.
    audited = judge(enrich(tables)).filter(F.col("referrer_id").isNotNull())
    per_day = audited.groupBy("referrer_id", F.to_date("referral_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    busiest = per_day.groupBy("referrer_id").agg(F.max("n").alias("busiest_day"))
    base = audited.groupBy("referrer_id").agg(
        F.count(F.lit(1)).alias("referrals"),
        F.avg((~F.col("is_business_logic_valid")).cast("double")).alias("invalid_share"),
        F.count_distinct("referee_id").alias("referees"),
        F.count_distinct("referee_phone").alias("phones"),
        F.coalesce(F.sum("reward_days"), F.lit(0.0)).alias("reward_days"),
        F.avg(F.col("has_reward").cast("double")).alias("rewarded_share"),
        F.avg((F.col("has_transaction") & ~F.col("is_paid")).cast("double")).alias("unpaid_share"),
        F.avg(F.col("_before_referral").cast("double")).alias("early_payment_share"),
        *[F.count_if(F.col("rule") == rule.upper()).alias(rule) for rule in SUSPECT],
    )
    return base.join(busiest, "referrer_id").select(
        "referrer_id",
        F.col("referrals").cast("double").alias("referrals"),
        "invalid_share",
        (F.col("referees") / F.col("referrals")).alias("referees_per_referral"),
        (F.col("phones") / F.greatest(F.col("referees"), F.lit(1))).alias("phones_per_referee"),
        "reward_days",
        "rewarded_share",
        "unpaid_share",
        "early_payment_share",
        (F.col("busiest_day") / F.col("referrals")).alias("busiest_day_share"),
        *SUSPECT,
    )


def anomaly_scores(features: DataFrame) -> DataFrame:
    """``features`` with an ``anomaly_score``, most unusual referrers first: how rare their behaviour is among all.

    The model is one histogram per feature, learned from all referrers; a score adds up the surprise of the
    referrer's bins, log2(all referrers / referrers in the bin). It is made of counts only, so the same referrers get
    the same scores however the data is partitioned. The driver holds only the histograms, of a few hundred bins.
    """
    clean = features.na.fill(0.0, list(FEATURES))
    bins = {f: F.floor(F.least(F.col(f) * 10, F.lit(20.0)) if f in SHARES else F.log2(F.col(f) + 1)).cast("int") for f in FEATURES}
    found = clean.select(F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), b.alias("bin")) for f, b in bins.items()])).alias("b"))
    histograms = {f: {} for f in FEATURES}
    for row in found.groupBy("b").count().collect():
        histograms[row["b"]["feature"]][row["b"]["bin"]] = row["count"]
    total = sum(histograms["referrals"].values())
    score = F.lit(0.0)
    for feature, bin_of in bins.items():
        surprise = {b: log2(total / n) for b, n in histograms[feature].items()}
        score = score + (F.element_at(F.create_map(*[F.lit(x) for pair in sorted(surprise.items()) for x in pair]), bin_of) if surprise else F.lit(0.0))
    most = [row["referrals"] for row in clean.orderBy(F.col("referrals").desc()).limit(2).select("referrals").collect()]
    if len(most) == 2 and most[0] > DOMINANT * most[1]:
        score = score + F.when(F.col("referrals") == most[0], 64.0 * len(FEATURES)).otherwise(0.0)
    # A distributed sort: the most unusual referrers come first.
    return clean.withColumn("anomaly_score", score).orderBy(F.col("anomaly_score").desc(), F.col("referrer_id"))


def referrer_anomaly_score(spark: SparkSession, path: str) -> DataFrame:
    """Every referrer's anomaly score, most unusual first."""
    return anomaly_scores(materialize(referrer_features(read_tables(spark, path)))).select("referrer_id", *FEATURES, "anomaly_score")


def review_queue(features: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most unusual referrers, ranked, with how many of their report rows each suspect rule decided."""
    first = anomaly_scores(features).limit(k)
    order = Window.orderBy(F.col("anomaly_score").desc(), F.col("referrer_id"))  # over k rows
    return first.select(
        F.row_number().over(order).alias("rank"), "referrer_id", "anomaly_score", F.col("referrals").cast("long").alias("referrals"), *SUSPECT
    )


def referrer_review_queue(spark: SparkSession, path: str, k: int = 100) -> DataFrame:
    """The list of referrers to look at next, the same on every run over the same tables."""
    return review_queue(materialize(referrer_features(read_tables(spark, path))), k)
