"""What was known of members at the time of a referral, from the times at which their snapshots were written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refwatch.operators.temporal import latest_by, near_in_time, with_previous
from refwatch.plans.clean import clean_members
from refwatch.plans.report import audit, shown
from refwatch.schemas import USER_LOG_TIMES
from refwatch.sources.tables import AuditTables, read_tables


def read_log_times(spark: SparkSession, path: str) -> DataFrame:
    """When each member snapshot was written: ``user_log_id``, ``logged_at``."""
    return spark.read.schema(USER_LOG_TIMES).option("recursiveFileLookup", "true").parquet(f"{path.rstrip('/')}/user_log_times.parquet")


def timed(snapshots: DataFrame, log_times: DataFrame) -> DataFrame:
    """The snapshots that have a time, with ``logged_at``."""
    times = log_times.where(F.col("logged_at").isNotNull()).groupBy("user_log_id").agg(F.max("logged_at").alias("logged_at"))
    return snapshots.join(times, snapshots["id"] == times["user_log_id"]).drop("user_log_id")


def lapsed_rewards_of(tables: AuditTables, log_times: DataFrame) -> DataFrame:
    """Earned rewards whose referrer's membership had expired by the snapshot known at the referral, and was renewed
    only later, so that the current member state hides it."""
    columns = ("referral_details_id", "referral_id", "referrer_id", "num_reward_days", "referral_at")
    audited = audit(tables, (*columns, "_referral_utc", "membership_expired_at", "rule"))
    earned = audited.where("rule = 'R1'").select(
        *shown(*columns), F.col("membership_expired_at").alias("expiry_now"), F.col("referrer_id").alias("member"), F.col("_referral_utc").alias("known_at")
    )
    snapshots = timed(clean_members(tables.user_logs), log_times).select(
        F.col("user_id").alias("member"), F.col("logged_at").alias("known_at"), "id", F.col("membership_expired_at").alias("expiry_then")
    )
    found = latest_by(earned, snapshots, "member", "known_at", "id", "expiry_then")
    return found.where("expiry_then <= referral_at").select(*columns, "expiry_then", "expiry_now")


def lapsed_referrer_rewards(spark: SparkSession, path: str) -> DataFrame:
    return lapsed_rewards_of(read_tables(spark, path), read_log_times(spark, path))


def existing_referees_of(tables: AuditTables, log_times: DataFrame) -> DataFrame:
    """Report rows whose referee was a member before the referral: a snapshot was written earlier."""
    since = timed(tables.user_logs.select("id", "user_id"), log_times).groupBy(F.col("user_id").alias("member")).agg(F.min("logged_at").alias("member_since"))
    columns = ("referral_details_id", "referral_id", "referrer_id", "referee_id", "referral_status", "num_reward_days", "is_business_logic_valid")
    audited = audit(tables, (*columns, "_referral_utc"))
    found = audited.join(since, (F.col("referee_id") == F.col("member")) & (F.col("member_since") < F.col("_referral_utc")))
    return found.select(*shown(*columns[:4]), "member_since", *shown(*columns[4:]))


def existing_member_referees(spark: SparkSession, path: str) -> DataFrame:
    return existing_referees_of(read_tables(spark, path), read_log_times(spark, path))


def club_moves_of(user_logs: DataFrame, log_times: DataFrame, referrals: DataFrame, days: int = 30) -> DataFrame:
    """Each change of a member's home club, with the referrals that the member made up to ``days`` before or after."""
    clubs = timed(clean_members(user_logs).where("homeclub is not null and user_id is not null"), log_times)
    clubs = clubs.select("user_id", F.col("id").alias("user_log_id"), F.col("logged_at").alias("moved_at"), F.col("homeclub").alias("to_club"))
    moves = with_previous(clubs, "user_id", ["moved_at", "user_log_id"], "to_club", "from_club").where("from_club != to_club").distinct()
    made = referrals.select(F.col("referrer_id").alias("user_id"), "referral_id", "referral_at").distinct()
    around = near_in_time(moves.select("user_id", "user_log_id", "moved_at"), made, "user_id", "moved_at", "referral_at", days)
    return moves.join(around.select("user_log_id", "referral_id", "referral_at"), "user_log_id", "left").select(
        "user_id", "user_log_id", "moved_at", "from_club", "to_club", "referral_id", "referral_at"
    )


def member_club_moves(spark: SparkSession, path: str) -> DataFrame:
    tables = read_tables(spark, path)
    return club_moves_of(tables.user_logs, read_log_times(spark, path), tables.user_referrals)
