"""Enrichment: one record per referral (times each matching transaction).

The cleaned referrals are left-joined to six sides: status text, reward,
the referrer's latest member state, transactions, the event-log roll-up and
the referee's latest lead state. All keys are exact and case-sensitive, and
null keys never match.

Join order is chosen for the shuffle, not for the reading: the joins that
keep one row per referral come first and the transaction join, the only one
that can fan out, runs last so that fewer rows cross the earlier shuffles. Jobs that
number the records look keys up apart, so that each referral moves only once.
Broadcasts are the planner's size-checked choice; null keys of the fact are
salted and hot keys are split by adaptive skew-join handling.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refwatch.functions.text import first_number
from refwatch.functions.time import DEFAULT_ZONE, localize, localize_instant
from refwatch.operators.joins import Lookup, left_lookup, lookups_in_order
from refwatch.operators.rows import distinct_first_of_few
from refwatch.plans.clean import TITLE_CASED, CleanTables, clean, clean_leads, clean_members, clean_referral_logs, title_cased
from refwatch.plans.clean import clean_rewards, clean_statuses, clean_transactions
from refwatch.plans.state import lead_state, log_rollup, log_rollup_by_time, member_state
from refwatch.sources.tables import POS, AuditTables, read_tables

COMPAT = "compat"
CORRECTED = "corrected"

# Referral sources with a fixed category; 'Lead' takes the lead's own category.
SOURCE_CATEGORIES = {"User Sign Up": "Online", "Draft Transaction": "Offline"}
LEAD_SOURCE = "Lead"
UNKNOWN_CATEGORY = "Unknown"


def source_category(source: Column, lead_category: Column) -> Column:
    """Online / Offline for the two fixed sources, the lead's category for
    'Lead', Unknown for anything else or a null result. Exact string matches."""
    expr = F.when(source == F.lit("User Sign Up"), F.lit(SOURCE_CATEGORIES["User Sign Up"]))
    expr = expr.when(source == F.lit("Draft Transaction"), F.lit(SOURCE_CATEGORIES["Draft Transaction"]))
    expr = expr.when(source == F.lit(LEAD_SOURCE), lead_category)
    return F.coalesce(expr, F.lit(UNKNOWN_CATEGORY))


def referrals_by_id(raw_referrals: DataFrame) -> DataFrame:
    """Cleaned referrals (title-cased names, whole-row distinct at first copy).

    Only rows with copies are moved to find the first ones. These are hashed on every column, so even a
    referral id shared by a large share of the rows spreads over many tasks; the joins on referral_id that
    follow can then be split by adaptive skew-join handling, which an aggregation partitioned on the id could not.
    """
    return distinct_first_of_few(title_cased("user_referrals", raw_referrals), TITLE_CASED["user_referrals"])


def reward_lookup(clean_rewards_df: DataFrame) -> DataFrame:
    return clean_rewards_df.select("id", "reward_value", "reward_type", first_number("reward_value").alias("reward_days"))


@dataclass(frozen=True)
class Sides:
    """The six lookups of the enrichment, by how they match."""

    small: list[Lookup]  # tables of a few rows
    single: list[Lookup]  # at most one match for a referral
    transactions: Lookup


def sides(
    statuses: DataFrame, rewards: DataFrame, members: DataFrame, transactions: DataFrame, rollup: DataFrame, leads: DataFrame
) -> Sides:
    tx = transactions.select(
        "transaction_id", "transaction_status", "transaction_at", "transaction_location", "transaction_type",
        "timezone_transaction", "_transaction_utc", F.col(POS).alias("_tx_pos"),
    )
    return Sides(
        small=[
            Lookup(statuses, "user_referral_status_id", "id", ["description"]),
            Lookup(reward_lookup(rewards), "referral_reward_id", "id", ["reward_days"]),
        ],
        single=[
            Lookup(
                rollup, "referral_id", "user_referral_id", ["created_at", "is_reward_granted"],
                rename={"created_at": "_log_created_utc", "is_reward_granted": "_granted"},
            ),
            Lookup(
                members, "referrer_id", "user_id",
                ["name", "phone_number", "homeclub", "timezone_homeclub", "membership_expired_at", "is_deleted"], salt_nulls=True,
            ),
            Lookup(leads, "referee_id", "lead_id", ["source_category"], salt_nulls=True),
        ],
        transactions=Lookup(
            tx, "transaction_id", "transaction_id",
            ["transaction_status", "transaction_at", "transaction_location", "transaction_type", "timezone_transaction",
             "_transaction_utc", "_tx_pos"],
            salt_nulls=True, rename={"transaction_at": "_transaction_local"},
        ),
    )


def join_sides(refs: DataFrame, sides: Sides) -> DataFrame:
    """The six left joins over cleaned referrals (with ``_pos``)."""
    for lookup in (*sides.small, *sides.single, sides.transactions):
        refs = lookup.join(refs)
    return refs


def join_sides_in_order(refs: DataFrame, raw_referrals: DataFrame, sides: Sides) -> DataFrame:
    """``join_sides`` with its rows in the order of the report: stored order of the referrals, then of their transactions."""
    lists = [f"_matches_{i}" for i in range(len(sides.small))]
    for lookup, name in zip(sides.small, lists):
        refs = lookup.listed(name).join(refs)
    # Only referrals of leads take the lead's category.
    of_lead = F.when(F.col("referral_source") == LEAD_SOURCE, F.col("referee_id")).alias("referee_id")
    keys = raw_referrals.select(POS, "referral_id", "referrer_id", of_lead, "transaction_id")
    rows = lookups_in_order(refs, keys, sides.single, sides.transactions, "_tx_pos")
    for name in lists:  # one row for each match again
        rows = rows.select("*", F.inline_outer(name)).drop(name)
    return rows


def enrich(
    tables: AuditTables, mode: str = COMPAT, referrals: DataFrame | None = None, in_order: bool = False
) -> DataFrame:
    """Enriched referral records with defaults and local times.

    In ``compat`` mode the transaction time, already local after cleaning, is
    read again as UTC and shown in the transaction's zone (a double shift), and
    the reward log time is the last one in stored order. ``corrected`` shows the
    true instant once and takes the latest log time. Internal columns (``_pos``,
    ``_tx_pos``, ``_referral_utc``, ``_transaction_utc``) support ordering and
    the corrected rules. ``referrals`` replaces the cleaned referrals, for
    example with a stream of already de-duplicated rows. ``in_order`` returns the
    rows of the tables' own referrals in stored order, ready to be numbered.
    """
    refs = referrals if referrals is not None else referrals_by_id(tables.user_referrals)
    if mode == COMPAT:
        rollup = log_rollup(distinct_first_of_few(tables.user_referral_logs))
    elif mode == CORRECTED:
        rollup = log_rollup_by_time(tables.user_referral_logs)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    looked_up = sides(
        clean_statuses(tables.user_referral_statuses),
        clean_rewards(tables.referral_rewards),
        member_state(clean_members(tables.user_logs)),
        clean_transactions(tables.paid_transactions),
        rollup,
        lead_state(clean_leads(tables.lead_log)),
    )
    joined = join_sides_in_order(refs, tables.user_referrals, looked_up) if in_order else join_sides(refs, looked_up)
    zone_home = F.coalesce(F.col("timezone_homeclub"), F.lit(DEFAULT_ZONE))
    zone_tx = F.coalesce(F.col("timezone_transaction"), F.lit(DEFAULT_ZONE))
    if mode == COMPAT:
        tx_shown = localize(F.col("_transaction_local"), zone_tx)
    else:
        tx_shown = localize_instant(F.col("_transaction_utc"), zone_tx)
    return joined.select(
        "referral_id",
        localize_instant("referral_at", zone_home).alias("referral_at"),
        localize_instant("updated_at", zone_home).alias("updated_at"),
        "referral_source",
        source_category(F.col("referral_source"), F.col("source_category")).alias("referral_source_category"),
        "referrer_id",
        "name",
        "phone_number",
        "homeclub",
        zone_home.alias("timezone_homeclub"),
        "membership_expired_at",
        F.coalesce(F.col("is_deleted"), F.lit(False)).alias("is_deleted"),
        "referee_id",
        "referee_name",
        "referee_phone",
        "description",
        "reward_days",
        "transaction_id",
        "transaction_status",
        tx_shown.alias("transaction_at"),
        "transaction_location",
        "transaction_type",
        zone_tx.alias("timezone_transaction"),
        localize_instant("_log_created_utc", zone_home).alias("log_created_at"),
        F.coalesce(F.col("_granted"), F.lit(False)).alias("is_reward_granted"),
        # Internal columns.
        F.col("referral_at").alias("_referral_utc"),
        F.col("updated_at").alias("_updated_utc"),
        "_transaction_utc",
        POS,
        "_tx_pos",
    )


ENRICHED_COLUMNS = (
    "referral_id", "referral_at", "updated_at", "referral_source", "referral_source_category", "referrer_id", "name",
    "phone_number", "homeclub", "timezone_homeclub", "membership_expired_at", "is_deleted", "referee_id",
    "referee_name", "referee_phone", "description", "reward_days", "transaction_id", "transaction_status",
    "transaction_at", "transaction_location", "transaction_type", "timezone_transaction", "log_created_at",
    "is_reward_granted",
)


def enriched_referrals(spark: SparkSession, path: str) -> DataFrame:
    return enrich(read_tables(spark, path)).select(*ENRICHED_COLUMNS)


# Single joins, each over the cleaned referrals -----------------------------------------


def _refs(tables: AuditTables) -> DataFrame:
    return referrals_by_id(tables.user_referrals)


def join_referral_status(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    df = left_lookup(_refs(t), clean_statuses(t.user_referral_statuses), "user_referral_status_id", "id", ["description"])
    return df.select("referral_id", "updated_at", "user_referral_status_id", "description")


def join_referral_reward(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    df = left_lookup(
        _refs(t), reward_lookup(clean_rewards(t.referral_rewards)), "referral_reward_id", "id",
        ["reward_value", "reward_type", "reward_days"],
    )
    return df.select("referral_id", "updated_at", "referral_reward_id", "reward_value", "reward_type", "reward_days")


def join_referrer(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    cols = ["name", "phone_number", "homeclub", "timezone_homeclub", "membership_expired_at", "is_deleted"]
    df = left_lookup(_refs(t), member_state(clean_members(t.user_logs)), "referrer_id", "user_id", cols, salt_nulls=True)
    return df.select("referral_id", "updated_at", "referrer_id", *cols)


def join_transaction(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    cols = ["transaction_status", "transaction_at", "transaction_location", "transaction_type", "timezone_transaction"]
    df = left_lookup(
        _refs(t), clean_transactions(t.paid_transactions), "transaction_id", "transaction_id", cols, salt_nulls=True
    )
    return df.select("referral_id", "updated_at", "transaction_id", *cols)


def join_reward_log(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    rollup = log_rollup(clean_referral_logs(t.user_referral_logs))
    df = left_lookup(
        _refs(t), rollup, "referral_id", "user_referral_id", ["created_at", "is_reward_granted"],
        salt_nulls=False, rename={"created_at": "log_created_at"},
    )
    return df.select("referral_id", "updated_at", "log_created_at", "is_reward_granted")


def join_lead_category(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    df = left_lookup(_refs(t), lead_state(clean_leads(t.lead_log)), "referee_id", "lead_id", ["source_category"],
                     salt_nulls=True)
    return df.select("referral_id", "updated_at", "referee_id", "source_category")


def source_categories(spark: SparkSession, path: str) -> DataFrame:
    """Each cleaned referral's source category (Online, Offline, the lead's own, Unknown)."""
    t = read_tables(spark, path)
    df = left_lookup(_refs(t), lead_state(clean_leads(t.lead_log)), "referee_id", "lead_id", ["source_category"],
                     salt_nulls=True)
    return df.select(
        "referral_id", "referral_source", "referee_id",
        source_category(F.col("referral_source"), F.col("source_category")).alias("referral_source_category"),
    )


def cleaned_tables(spark: SparkSession, path: str) -> CleanTables:
    return clean(read_tables(spark, path))
