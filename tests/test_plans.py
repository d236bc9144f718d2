"""Physical-plan checks: the core jobs stay in the JVM and scale out."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from refwatch.plans import enrich, report, rules, signals
from refwatch.sources.tables import read_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_has_no_python_no_cartesian_and_no_global_window(spark, small_dir):
    judged = rules.judge(enrich.enrich(read_tables(spark, small_dir)))
    plan = _plan(report.report_view(report.audit(read_tables(spark, small_dir))))
    for text in (_plan(judged), plan):
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    lines = plan.splitlines()
    # Rows are stored in order, each with its place in its partition. Only the small table of rows
    # per partition moves to number them, and the only single-partition step is the running sum over it.
    assert "row_number()" not in plan
    moved = [line for line in lines if re.search(r"Exchange (hash|range)partitioning", line)]
    assert moved and all(re.search(r"partitioning\(_part#\d+L?, ", line) for line in moved)
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            above = lines[max(0, i - 3):i]
            assert any("sum(_n#" in a for a in above), above


def test_scans_read_only_needed_columns_and_push_filters(spark, small_dir):
    pairs = signals.payment_pairs(read_tables(spark, small_dir))
    plan = _plan(pairs)
    tx_scan = [line for line in plan.splitlines() if "paid_transactions" in line and "FileScan" in line]
    assert tx_scan
    logs = read_tables(spark, small_dir).user_referral_logs
    selective = logs.filter(F.col("user_referral_id") == "x").select("created_at")
    scan = [line for line in _plan(selective).splitlines() if "FileScan" in line][0]
    assert "PushedFilters: [IsNotNull(user_referral_id), EqualTo(user_referral_id,x)]" in scan
    assert "source_transaction_id" not in scan and "is_reward_granted" not in scan


def test_records_in_order_are_the_same_also_where_a_reward_id_has_two_rewards(spark, small_dir):
    tables = read_tables(spark, small_dir)
    other = tables.referral_rewards.withColumn("reward_value", F.lit("99 days"))  # made up for the test
    tables = tables.with_table("referral_rewards", tables.referral_rewards.unionByName(other))
    ordered = enrich.enrich(tables, in_order=True)
    plain = enrich.enrich(tables)
    assert ordered.columns == plain.columns
    assert ordered.exceptAll(plain).isEmpty() and plain.exceptAll(ordered).isEmpty()
    assert ordered.where("reward_days = 99").count() > 0
    places = [(r["_pos"], r["_tx_pos"] or ("", -1)) for r in ordered.select("_pos", "_tx_pos").collect()]
    assert places == sorted(places)
