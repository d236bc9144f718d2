"""Declared schemas of the seven input tables and of the audit report."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


USER_REFERRALS = _schema(
    ("referral_at", TimestampType()),
    ("referral_id", StringType()),
    ("referee_id", StringType()),
    ("referee_name", StringType()),
    ("referee_phone", StringType()),
    ("referral_reward_id", LongType()),
    ("referral_source", StringType()),
    ("referrer_id", StringType()),
    ("transaction_id", StringType()),
    ("updated_at", TimestampType()),
    ("user_referral_status_id", LongType()),
)

USER_REFERRAL_STATUSES = _schema(
    ("id", LongType()),
    ("description", StringType()),
    ("created_at", TimestampType()),
)

REFERRAL_REWARDS = _schema(
    ("id", LongType()),
    ("reward_value", StringType()),
    ("created_at", TimestampType()),
    ("reward_type", LongType()),
)

USER_LOGS = _schema(
    ("id", LongType()),
    ("user_id", StringType()),
    ("name", StringType()),
    ("phone_number", StringType()),
    ("homeclub", StringType()),
    ("timezone_homeclub", StringType()),
    ("membership_expired_date", DateType()),
    ("is_deleted", BooleanType()),
)

#: When member snapshots were written. The audit report doesn't need it.
USER_LOG_TIMES = _schema(
    ("user_log_id", LongType()),
    ("logged_at", TimestampType()),
)

PAID_TRANSACTIONS = _schema(
    ("transaction_id", StringType()),
    ("transaction_status", StringType()),
    ("transaction_at", TimestampType()),
    ("transaction_location", StringType()),
    ("timezone_transaction", StringType()),
    ("transaction_type", StringType()),
)

USER_REFERRAL_LOGS = _schema(
    ("id", LongType()),
    ("user_referral_id", StringType()),
    ("source_transaction_id", StringType()),
    ("created_at", TimestampType()),
    ("is_reward_granted", BooleanType()),
)

LEAD_LOG = _schema(
    ("id", LongType()),
    ("lead_id", StringType()),
    ("source_category", StringType()),
    ("created_at", TimestampType()),
    ("preferred_location", StringType()),
    ("timezone_location", StringType()),
    ("current_status", StringType()),
)

# Input tables in the order the audit documents them.
INPUT_SCHEMAS: dict[str, StructType] = {
    "user_referrals": USER_REFERRALS,
    "user_referral_statuses": USER_REFERRAL_STATUSES,
    "referral_rewards": REFERRAL_REWARDS,
    "user_logs": USER_LOGS,
    "paid_transactions": PAID_TRANSACTIONS,
    "user_referral_logs": USER_REFERRAL_LOGS,
    "lead_log": LEAD_LOG,
}

TABLE_NAMES: tuple[str, ...] = tuple(INPUT_SCHEMAS)

# The business key of each table, used by validation and key reports.
TABLE_KEYS: dict[str, str] = {
    "user_referrals": "referral_id",
    "user_referral_statuses": "id",
    "referral_rewards": "id",
    "user_logs": "user_id",
    "paid_transactions": "transaction_id",
    "user_referral_logs": "user_referral_id",
    "lead_log": "lead_id",
}

# Zone columns of the tables that carry one.
ZONE_COLUMNS: dict[str, str] = {
    "user_logs": "timezone_homeclub",
    "paid_transactions": "timezone_transaction",
    "lead_log": "timezone_location",
}

REPORT = _schema(
    ("referral_details_id", LongType()),
    ("referral_id", StringType()),
    ("referral_source", StringType()),
    ("referral_source_category", StringType()),
    ("referral_at", TimestampNTZType()),
    ("referrer_id", StringType()),
    ("referrer_name", StringType()),
    ("referrer_phone_number", StringType()),
    ("referrer_homeclub", StringType()),
    ("referee_id", StringType()),
    ("referee_name", StringType()),
    ("referee_phone", StringType()),
    ("referral_status", StringType()),
    ("num_reward_days", DoubleType()),
    ("transaction_id", StringType()),
    ("transaction_status", StringType()),
    ("transaction_at", TimestampNTZType()),
    ("transaction_location", StringType()),
    ("transaction_type", StringType()),
    ("updated_at", TimestampNTZType()),
    ("reward_granted_at", TimestampNTZType()),
    ("is_business_logic_valid", BooleanType()),
)

REPORT_COLUMNS: tuple[str, ...] = tuple(REPORT.fieldNames())

# What each report column holds, with an invented example; shipped with the data dictionary.
REPORT_DESCRIPTIONS: dict[str, tuple[str, str]] = {
    "referral_details_id": ("Row number of the report: counts up from 101 in stored order, without gaps.", "117"),
    "referral_id": ("Key of the referral; several rows share it if several payments match.", "a3f0"),
    "referral_source": ("Channel as exported, before it is mapped to a category.", "Lead"),
    "referral_source_category": ("Online or Offline; for leads, the category of the lead's latest snapshot.", "Offline"),
    "referral_at": ("Wall-clock time of the referral at the referrer's home club.", "2031-02-03 18:45:00"),
    "referrer_id": ("Member key from the referral; null if nobody is credited.", "77be"),
    "referrer_name": ("Last name that the member snapshots give for the referrer.", "Ayu Lestari"),
    "referrer_phone_number": ("Last phone number in the referrer's snapshots.", "0800 11 22"),
    "referrer_homeclub": ("Last home club in the referrer's snapshots.", "NORTH PIER"),
    "referee_id": ("Key of the invited person: a lead, a member or neither.", "c41d"),
    "referee_name": ("Name entered with the referral, in title case.", "Budi Santoso"),
    "referee_phone": ("Phone number entered with the referral.", "0800 33 44"),
    "referral_status": ("Text of the status that the referral's status id points to.", "Menunggu"),
    "num_reward_days": ("Days of membership promised, read from the reward's free text; 0 if there are none.", "14"),
    "transaction_id": ("Payment key stored on the referral, also if no such payment exists.", "e902"),
    "transaction_status": ("State of the matching payment attempt.", "Void"),
    "transaction_at": ("Wall-clock time of the payment at the paying club.", "2031-02-05 09:10:30"),
    "transaction_location": ("Club that took the payment.", "HARBOUR EAST"),
    "transaction_type": ("Whether the payment starts, resumes or extends a membership.", "Renewal"),
    "updated_at": ("Wall-clock time of the referral's last change.", "2031-02-06 07:00:00"),
    "reward_granted_at": ("Wall-clock time of the referral's last logged event.", "2031-03-01 12:30:00"),
    "is_business_logic_valid": ("Verdict: true under the rules for earned or unowed rewards, else false.", "false"),
}
