"""Membership, payment, reward, identity and review jobs: against SQL, and over rows made up for the cases that matter."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from comparing import assert_same_rows, canon, duck_for
from refwatch.operators.temporal import latest_by, near_in_time, with_running
from refwatch.plans import member_sql as sql
from refwatch.plans import membership, network, payments, profile, report, review, rewards, versions
from refwatch.schemas import INPUT_SCHEMAS
from refwatch.sources.tables import AuditTables, positioned, read_tables

CASES = {
    "lapsed_referrer_rewards": (membership.lapsed_referrer_rewards, sql.LAPSED_REFERRER_REWARDS_SQL),
    "existing_member_referees": (membership.existing_member_referees, sql.EXISTING_MEMBER_REFEREES_SQL),
    "member_club_moves": (membership.member_club_moves, sql.MEMBER_CLUB_MOVES_SQL),
    "reward_payment_reconciliation": (payments.reward_payment_reconciliation, sql.REWARD_PAYMENT_RECONCILIATION_SQL),
    "member_reward_statement": (rewards.member_reward_statement, sql.MEMBER_REWARD_STATEMENT_SQL),
    "reward_rule_relaxation": (rewards.reward_rule_relaxation, sql.REWARD_RULE_RELAXATION_SQL),
}
DAY = dt.timedelta(days=1)
START = dt.datetime(2024, 3, 1, 12)


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_job_equals_its_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    job, statement = CASES[name]
    assert_same_rows(job(spark, folder), duck_for(folder), statement)


def made_tables(spark, **rows) -> AuditTables:
    """The seven tables with the given rows (dictionaries); columns that are left out are null."""
    frames = {}
    for name, schema in INPUT_SCHEMAS.items():
        values = [tuple(row.get(c) for c in schema.fieldNames()) + (at,) for at, row in enumerate(rows.get(name, []))]
        frames[name] = positioned(spark.createDataFrame(values, StructType([*schema.fields, StructField("at", LongType())])), "at").drop("at")
    return AuditTables(**frames)


def test_a_busy_key_gets_its_latest_value(spark):
    draw = random.Random(5)
    times = [START + dt.timedelta(hours=draw.randrange(300)) for _ in range(3000)]
    held = [("busy", t, k, draw.choice([None, f"v{k}"])) for k, t in enumerate(times)] + [("rare", START, 1, "old"), ("rare", None, 2, "no time"), (None, START, 3, "no key")]
    asked = [("busy", START + dt.timedelta(hours=h), h) for h in range(-2, 302)] + [("rare", START, 1000), ("rare", START - DAY, 1001), ("other", START, 1002), (None, START, 1003)]
    got = latest_by(
        spark.createDataFrame(asked, "k string, t timestamp, n int"), spark.createDataFrame(held, "k string, t timestamp, tie int, v string"), "k", "t", "tie", "v"
    )
    want = set()
    for key, time, n in asked[:-1]:
        before = [(t, tie, v) for k, t, tie, v in held if k == key and t and v and t <= time]
        want.add((n, max(before)[2] if before else None))
    assert {(r["n"], r["v"]) for r in got.collect()} == want


def test_running_totals_of_a_busy_key(spark):
    rows = [("busy", k, k % 7) for k in range(2000)] + [("rare", 1, 5), (None, 1, 2), (None, 2, 3)]
    got = with_running(spark.createDataFrame(rows, "k string, at int, n int").repartition(5), "k", ["at"], {"total": F.col("n")})
    total, want = {}, set()
    for key, at, n in rows:
        total[key] = total.get(key, 0) + n
        want.add((key, at, total[key]))
    assert {(r["k"], r["at"], r["total"]) for r in got.collect()} == want


def test_both_ends_of_the_days_around_a_move_count(spark):
    moved, second = START + 5 * DAY, dt.timedelta(seconds=1)
    logs = [(1, "m", "A"), (2, "m", "B"), (3, "m", "B"), (4, "m", None), (5, "n", "A"), (6, "n", "C"), (2, "m", "B")]
    members = made_tables(spark, user_logs=[{"id": i, "user_id": u, "homeclub": c} for i, u, c in logs]).user_logs
    times = spark.createDataFrame([(1, START), (2, moved), (2, moved), (3, moved + DAY), (4, moved), (5, START), (6, START)], "user_log_id long, logged_at timestamp")
    made = [("first", moved - 30 * DAY), ("early", moved - 30 * DAY - second), ("last", moved + 30 * DAY), ("late", moved + 30 * DAY + second), ("last", moved + 30 * DAY)]
    referrals = made_tables(spark, user_referrals=[{"referrer_id": "m", "referral_id": r, "referral_at": t} for r, t in made]).user_referrals
    got = {(r["user_log_id"], r["from_club"], r["to_club"], r["referral_id"]) for r in membership.club_moves_of(members, times, referrals).collect()}
    assert got == {(2, "A", "B", "first"), (2, "A", "B", "last"), (6, "A", "C", None)}
    near = near_in_time(spark.createDataFrame([("m", moved)], "k string, a timestamp"), spark.createDataFrame([("m", t) for _, t in made], "k string, b timestamp"), "k", "a", "b", 30)
    assert near.count() == 3


def test_a_phone_of_thousands_of_ids_is_one_group(spark):
    members = [{"user_id": f"u{k:05d}", "phone_number": "1"} for k in range(4000)] + [{"user_id": "x", "phone_number": "-"}, {"user_id": "y", "phone_number": "-"}, {"user_id": "z"}]
    referrals = [
        {"referral_id": "a", "referrer_id": "u00003", "referee_id": "w", "referee_phone": "2"}, {"referral_id": "b", "referrer_id": "w", "referee_id": "w", "referee_phone": "1"},
        {"referral_id": "b", "referrer_id": "w", "referee_id": "w"}, {"referral_id": "c", "referrer_id": "x", "referee_id": "w"}, {"referral_id": "d", "referrer_id": "out", "referee_id": "z"},
    ]
    tables = made_tables(spark, user_logs=members, user_referrals=referrals)
    got = {r["id"]: tuple(r)[1:] for r in network.linked_identities_of(tables.user_logs, tables.user_referrals).collect()}
    assert got == {m["user_id"]: ("u00000", 4001, 2) for m in members[:4000]} | {"w": ("u00000", 4001, 2)} | {k: (k, 1, 0) for k in "xyz"}


def test_kept_verdicts_can_be_compared_both_ways(spark, small_dir, tmp_path):
    tables, target = read_tables(spark, small_dir), str(tmp_path / "verdicts")
    unpaid = tables.with_table("paid_transactions", tables.paid_transactions.where("transaction_status != 'PAID'"))
    first = versions.store_verdicts(unpaid, target, "first")
    second = versions.store_verdicts(tables, target, "second")
    changes = versions.verdict_changes(versions.read_verdicts(spark, target, "first"), second).collect()
    assert changes and all(r["earlier_rules"] != r["later_rules"] for r in changes)
    back = versions.verdict_changes(second, first)
    assert canon(back.select("referral_id", "later_rules", "earlier_rules", "later_valid", "earlier_valid").collect()) == canon(changes)
    assert versions.verdict_changes(second, report.verdicts_of(tables)).count() == 0


def test_profile_of_any_table(spark):
    rows = [(0.0, "a", 1), (-0.0, "A", None), (float("nan"), " a", 1), (float("inf"), "", 2), (None, None, 2)]
    wide = "`a.b` double, t string, n int"
    tables = {"full": spark.createDataFrame(rows, wide), "empty": spark.createDataFrame([], wide)}
    got = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in profile.profile_tables(tables).collect()}
    assert got == {
        ("full", "a.b"): (1, "double", 2, 2), ("full", "t"): (2, "string", 1, 4), ("full", "n"): (3, "int", 1, 2),
        ("empty", "a.b"): (1, "double", 0, 0), ("empty", "t"): (2, "string", 0, 0), ("empty", "n"): (3, "int", 0, 0),
    }


def test_profile_of_given_tables_equals_plain_counts(spark, small_dir):
    con = duck_for(small_dir)
    for row in profile.profile_any_table(spark, small_dir).collect():
        missing = f"count(*) - count({row['column_name']})"
        want = con.sql(f"SELECT {missing}, count(DISTINCT {row['column_name']}) FROM {row['table_name']}").fetchall()[0]
        assert (row["null_count"], row["distinct_count"]) == want, row


def test_the_review_queue_is_the_same_however_rows_are_dealt(spark, small_dir):
    features = review.materialize(review.referrer_features(read_tables(spark, small_dir)))
    one = review.review_queue(features.repartition(1), 50).collect()
    assert one == review.review_queue(features.repartition(13), 50).collect()
    assert one[:7] == review.review_queue(features.repartition(4), 7).collect()
    assert [r["rank"] for r in one] == list(range(1, len(one) + 1))


def test_repeated_payments_and_referrals_add_no_grants(spark):
    grant = {"user_referral_id": "r", "source_transaction_id": "t", "is_reward_granted": True, "created_at": START}
    logs = [grant | {"id": 1}, grant | {"id": 1}, grant | {"id": 2, "created_at": START - DAY}, grant | {"id": 3, "source_transaction_id": None}, grant | {"id": 4, "user_referral_id": "q"}]
    tables = made_tables(
        spark, user_referral_logs=logs, user_referrals=[{"referral_id": "r", "transaction_id": "t", "referee_name": n} for n in "aab"],
        paid_transactions=[{"transaction_id": "t", "transaction_status": s} for s in ("PAID", "paid", "VOID")],
    )
    got = {tuple(r[c] for c in ("user_referral_id", "source_transaction_id", "grants", "outcome", "is_paid")) for r in payments.reconciliation_of(tables).collect()}
    assert got == {("r", "t", 2, "same_payment", True), ("r", None, 1, "no_payment", False), ("q", "t", 1, "unknown_referral", True)}
