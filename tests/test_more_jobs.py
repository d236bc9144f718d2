"""Jobs without an SQL statement of their result, checked against brute force, exact round
trips or stated bounds, on small inputs the tests build."""

from __future__ import annotations

import collections
import math
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from comparing import canon, duck_for
from refwatch.operators.graph import MOST_SENT, _sent_if_small, connected_components, reachability
from refwatch.plans import audit_sql as sql
from refwatch.plans import network, profile, report, review, signals, state
from refwatch.schemas import TABLE_NAMES
from refwatch.sources.tables import POS, read_tables
from refwatch.streaming import jobs as streaming


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "referrer_id string, referee_id string")


def test_components_and_reach_on_hand_made_edges(spark):
    # A made-up network: a ring a->b->c->a, a chain d->e->f, a self-loop and null ends.
    pairs = [("a", "b"), ("b", "c"), ("c", "a"), ("d", "e"), ("e", "f"), ("g", "g"), (None, "h"), ("i", None),
             ("d", "e")]
    comp = {r.node_id: (r.component_id, r.size) for r in network.chain_components_of(_edges(spark, pairs)).collect()}
    assert comp == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 3), "e": ("d", 3), "f": ("d", 3)}
    reach = {r.referrer_id: (r.direct, r.reach, r.depth) for r in network.reach_of(_edges(spark, pairs)).collect()}
    assert reach == {"a": (1, 2, 2), "b": (1, 2, 2), "c": (1, 2, 2), "d": (1, 2, 2), "e": (1, 1, 1)}


def _brute_components(edges):
    und = collections.defaultdict(set)
    for a, b in edges:
        und[a].add(b)
        und[b].add(a)
    out = {}
    for n in list(und):
        if n in out:
            continue
        seen, stack = {n}, [n]
        while stack:
            for y in und[stack.pop()]:
                if y not in seen:
                    seen.add(y)
                    stack.append(y)
        for x in seen:
            out[x] = (min(seen), len(seen))
    return out


def test_components_match_brute_force_on_tables(spark, small_dir):
    rows = pq.read_table(f"{small_dir}/user_referrals.parquet", columns=["referrer_id", "referee_id"]).to_pylist()
    edges = {(r["referrer_id"], r["referee_id"]) for r in rows
             if r["referrer_id"] and r["referee_id"] and r["referrer_id"] != r["referee_id"]}
    got = {r.node_id: (r.component_id, r.size) for r in network.referral_chain_components(spark, small_dir).collect()}
    assert got == _brute_components(edges)


def test_graph_operators_do_not_depend_on_direction_or_repeats(spark):
    e1 = _edges(spark, [("x", "y"), ("y", "z")])
    e2 = _edges(spark, [("z", "y"), ("y", "x"), ("x", "y")])
    a = sorted(connected_components(e1, "referrer_id", "referee_id").collect())
    b = sorted(connected_components(e2, "referrer_id", "referee_id").collect())
    assert a == b
    assert reachability(e1, "referrer_id", "referee_id").count() == 3


def test_late_rounds_of_reach_do_not_move_the_pairs_reached_before(spark):
    found = reachability(_edges(spark, [(f"n{k}", f"n{k + 1}") for k in range(6)]), "referrer_id", "referee_id")
    assert {(r.root, r.node): r.distance for r in found.collect()} == {(f"n{a}", f"n{b}"): b - a for a in range(6) for b in range(a + 1, 7)}
    # A few new pairs are looked up among those reached before by sending the new ones to every task.
    few = spark.range(10)
    assert _sent_if_small(few, 10)._jdf.queryExecution().analyzed().toString().startswith("ResolvedHint")
    assert _sent_if_small(few, MOST_SENT + 1) is few


def test_streaming_restart_neither_loses_nor_repeats(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp") + "/verdicts"
    ckpt = tempfile.mkdtemp(prefix="run-stream-ckpt-", dir="/tmp")
    streaming.run_referral_verdicts(spark, small_dir, out, ckpt)
    first = spark.read.parquet(out).count()
    streaming.run_referral_verdicts(spark, small_dir, out, ckpt)
    assert spark.read.parquet(out).count() == first == report.verdict_reasons(spark, small_dir).count()


def test_audit_sample_is_reproducible_and_within_bounds(spark, mid_dir):
    a = review.audit_sample(spark, mid_dir, seed=5)
    b = review.audit_sample(spark, mid_dir, seed=5)
    assert sorted(a.collect()) == sorted(b.collect())
    strata = report.report_of(read_tables(spark, mid_dir)).groupBy("referral_status", "is_business_logic_valid").count()
    drawn = {(r.referral_status, r.is_business_logic_valid): r["count"]
             for r in a.groupBy("referral_status", "is_business_logic_valid").count().collect()}
    for r in strata.collect():
        n = r["count"]
        k = drawn.get((r.referral_status, r.is_business_logic_valid), 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_approx_distinct_within_stated_error(spark, mid_dir):
    exact = {(r.table_name, r.column_name): r.distinct_count
             for r in profile.distinct_count_profile(spark, mid_dir).collect()}
    approx = {(r.table_name, r.column_name): r.approx_distinct
              for r in profile.approx_distinct_profile(spark, mid_dir).collect()}
    assert exact.keys() == approx.keys()
    for key, n in exact.items():
        bound = 0 if n <= 1 else math.ceil(0.05 * n)
        assert abs(approx[key] - n) <= bound, key


def test_profiles_match_duckdb(spark, small_dir):
    con = duck_for(small_dir)
    got = {(r.table_name, r.column_name): (r.null_count, r.distinct_count)
           for r in profile.profile_of(read_tables(spark, small_dir)).collect()}
    for t in TABLE_NAMES:
        for (c,) in con.sql(f"SELECT column_name FROM (DESCRIBE {t})").fetchall():
            want = con.sql(f'SELECT count(*) FILTER (WHERE "{c}" IS NULL), count(DISTINCT "{c}") FROM {t}').fetchall()[0]
            assert got[(t, c)] == want, (t, c)


def test_latest_version_merge_equals_one_run(spark, small_dir):
    from refwatch.plans.clean import clean_referrals

    cleaned = clean_referrals(read_tables(spark, small_dir).user_referrals)
    # Overlapping batches: rows 200 to 299 arrive twice and must count once.
    first, second = cleaned.filter(F.col(f"{POS}.row") < 300), cleaned.filter(F.col(f"{POS}.row") >= 200)
    target = tempfile.mkdtemp(prefix="run-versions-", dir="/tmp") + "/current"
    state.upsert_current_versions(spark, target, first)
    merged = state.upsert_current_versions(spark, target, second)
    assert canon(merged.drop(POS).collect()) == canon(state.current_versions(cleaned).drop(POS).collect())


def test_quantiles_are_actual_lags_near_their_rank(spark, mid_dir):
    pairs = signals.payment_pairs(read_tables(spark, mid_dir))
    lags = collections.defaultdict(list)
    for r in pairs.collect():
        lags[r.referral_source_category].append(r.lag_hours)
    for r in signals.approx_lag_quantiles(spark, mid_dir).collect():
        values = sorted(lags[r.referral_source_category])
        n = len(values)
        assert r.pairs == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_state_history_splits_a_hot_member(spark):
    # Made-up snapshots: one member with 600 snapshots whose club and deletion
    # flag change every few rows, and a quiet member, over 7 range partitions.
    import datetime as dt

    rows = []
    for i in range(600):
        rows.append((i, "hot", f"CLUB {i // 7 % 3}", "Asia/Jakarta", dt.datetime(2024, 1, 1) + dt.timedelta(days=i // 2),
                     i % 50 == 0, i))
    rows += [(1000, "quiet", "CLUB X", None, None, None, 1000), (1001, "quiet", "CLUB X", None, None, None, 1001)]
    schema = ("id long, user_id string, homeclub string, timezone_homeclub string, "
              "membership_expired_at timestamp_ntz, is_deleted boolean, p long")
    from refwatch.sources.tables import positioned

    df = positioned(spark.createDataFrame(rows, schema), "p").drop("p")
    got = sorted((r.user_id, r.id, r.changed) for r in state.state_changes(df, partitions=7).collect())
    tracked = ("homeclub", "timezone_homeclub", "membership_expired_at", "is_deleted")
    want = []
    by_member = collections.defaultdict(list)
    for r in rows:
        by_member[r[1]].append(r)
    for member, snaps in by_member.items():
        snaps.sort(key=lambda r: (r[4] is None, r[4] or dt.datetime.min, r[6]))
        prev = None
        for r in snaps:
            values = dict(zip(tracked, r[2:6]))
            if prev is None:
                want.append((member, r[0], ""))
            else:
                changed = [c for c in tracked if values[c] != prev[c]]
                if changed:
                    want.append((member, r[0], ",".join(changed)))
            prev = values
    assert got == sorted(want)


def test_verdict_mode_changes_match_both_reports(spark, small_dir):
    con = duck_for(small_dir)
    compat = {r[0]: r[2] for r in con.sql(sql.VERDICT_REASONS_SQL).fetchall()}
    corrected_sql = sql.AUDIT_CORRECTED_PREFIX + "SELECT referral_details_id, rule FROM audited"
    corrected = {r[0]: r[1] for r in con.sql(corrected_sql).fetchall()}
    want = sorted((i, compat[i], corrected[i]) for i in compat if compat[i] != corrected[i])
    got = sorted((r.referral_details_id, r.rule, r.corrected_rule)
                 for r in report.verdict_mode_changes(spark, small_dir).collect())
    assert got == want


def test_approximate_reach_is_close_to_exact(spark, mid_dir):
    exact = {r.referrer_id: r.reach for r in network.referral_reach(spark, mid_dir).collect()}
    approx = {r.referrer_id: r.approx_reach for r in network.referral_reach_approx(spark, mid_dir).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        # A root on a cycle also counts itself in the estimate.
        assert abs(approx[k] - n) <= max(2, math.ceil(0.05 * n)), (k, n, approx[k])


def test_report_csv_rewrite_leaves_one_copy(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-report-csv-", dir="/tmp") + "/report"
    first = report.report_csv_export(spark, small_dir, out).count()
    again = report.report_csv_export(spark, small_dir, out)
    assert again.count() == first == report.referral_report(spark, small_dir).count()
    assert again.select("referral_details_id").distinct().count() == first
