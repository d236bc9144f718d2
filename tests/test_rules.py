"""The ordered rules on hand-written enriched rows: every branch fires, nothing is null."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from refwatch.plans.rules import judge

COLUMNS = ("reward_days double, description string, transaction_id string, transaction_status string, "
           "transaction_type string, is_deleted boolean, is_reward_granted boolean, "
           "membership_expired_at timestamp_ntz, referral_at timestamp_ntz, transaction_at timestamp_ntz, "
           "timezone_homeclub string, _referral_utc timestamp, _transaction_utc timestamp, case string")

T0 = dt.datetime(2024, 5, 10, 12, 0)
LATER = dt.datetime(2024, 5, 12, 12, 0)
EARLIER = dt.datetime(2024, 5, 8, 12, 0)
NEXT_MONTH = dt.datetime(2024, 6, 2, 12, 0)
EXPIRY = dt.datetime(2025, 1, 1, 7, 0)


def row(case, reward=20.0, status="Berhasil", tx="t1", paid="Paid", kind="New", deleted=False, granted=False,
        expiry=EXPIRY, at=T0, tx_at=LATER):
    return (reward, status, tx, paid, kind, deleted, granted, expiry, at, tx_at, "Asia/Jakarta", None, None, case)


# Made-up referrals, one per branch of the rule order.
CASES = [
    (row("earned"), "R1"),
    (row("pending, no reward", reward=None, status="Menunggu"), "R2"),
    (row("failed, zero reward", reward=0.0, status="Tidak Berhasil"), "R2"),
    (row("reward, pending", status="Menunggu"), "R3"),
    (row("reward, unknown status", status=None), "R3"),
    (row("reward, no transaction", tx=None, paid=None, kind=None, tx_at=None), "R4"),
    (row("paid, unrewarded, cancelled", reward=None, status="Dibatalkan"), "R5"),
    (row("successful, unrewarded, unpaid", reward=None, paid="Void"), "R6"),
    (row("paid before referral", reward=None, status="Dibatalkan", tx_at=EARLIER), "R7"),
    (row("rewarded, paid next month", tx_at=NEXT_MONTH), "R8"),
    (row("deleted referrer", deleted=True), "R8"),
    (row("expired membership", expiry=EARLIER), "R8"),
    (row("unmatched referrer", expiry=None), "R8"),
    (row("equal times", tx_at=T0, reward=None, status="Dibatalkan"), "R8"),
]


def test_each_rule_fires(spark):
    df = spark.createDataFrame([c for c, _ in CASES], COLUMNS)
    got = {r.case: (r.rule, r.is_business_logic_valid) for r in judge(df).collect()}
    for c, rule in CASES:
        assert got[c[-1]] == (rule, rule in ("R1", "R2")), c[-1]


def test_predicates_are_never_null(spark):
    df = spark.createDataFrame([row("all null", None, None, None, None, None, None, None, None, T0, None)], COLUMNS)
    judged = judge(df)
    preds = [c for c in judged.columns if c not in df.columns]
    nulls = judged.select([F.count_if(F.col(c).isNull()).alias(c) for c in preds]).first().asDict()
    assert all(v == 0 for v in nulls.values())
    assert judged.first().rule == "R8"
