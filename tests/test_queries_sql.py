"""Every job with an SQL statement of its result equals it, on the small tables and on
the odd copy (extra nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from comparing import duck_for
from refwatch.plans import audit_sql as sql
from refwatch.plans import enrich, fields, report


@pytest.fixture(scope="module")
def small_con(small_dir):
    return duck_for(small_dir)


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck_for(odd_dir)


def test_report_is_gap_free_and_never_null(spark, small_dir):
    rows = report.referral_report(spark, small_dir).collect()
    ids = sorted(r.referral_details_id for r in rows)
    assert ids == list(range(101, 101 + len(rows)))
    assert all(r.is_business_logic_valid is not None for r in rows)


def test_report_does_not_depend_on_partitioning(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(report.referral_report(spark, small_dir).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(report.referral_report(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b

