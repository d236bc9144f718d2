"""Erasure, payment matching on streams, join keys and the outlook of pending referrals."""

from __future__ import annotations

import datetime as dt
import itertools

import duckdb
import pytest
from pyspark.sql import functions as F

from comparing import assert_same_rows, canon, duck_for
from refwatch.plans import erasure, keys, member_sql, outlook, report
from refwatch.sources.tables import POS, read_table, read_tables
from refwatch.streaming import payments
from test_member_jobs import START, made_tables

HOUR = dt.timedelta(hours=1)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("job, statement", [
    (erasure.personal_data_erasure, member_sql.PERSONAL_DATA_ERASURE_SQL),
    (payments.streaming_payment_matching, member_sql.STREAMING_PAYMENT_MATCHING_SQL),
])
def test_job_equals_its_sql(spark, request, which, job, statement):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duck_for(folder), statement)


def test_erasure_keeps_rows_order_and_verdicts(spark, odd_dir, tmp_path):
    tables = read_tables(spark, odd_dir)
    counts = erasure.personal_data_erasure(spark, odd_dir, str(tmp_path / "new")).collect()
    erased = {row["user_id"] for row in counts}
    assert sum(row["snapshots"] for row in counts) and sum(row["referrals"] for row in counts)
    new = tables
    for name, (person, columns) in erasure.PERSONAL.items():
        new = new.with_table(name, read_table(spark, str(tmp_path / "new"), name))
        before, after = (t.get(name).orderBy(POS).drop(POS).collect() for t in (tables, new))
        assert after == [type(row)(**row.asDict() | (dict.fromkeys(columns) if row[person] in erased else {})) for row in before]
    rules = lambda t: canon(report.verdicts_of(t).groupBy("referral_id").agg(F.sort_array(F.collect_set("rule")).cast("string")).collect())
    assert rules(new) == rules(tables)
    again = erasure.erase(new, erasure.deleted_members(new), str(tmp_path / "again")).collect()
    assert sorted(again) == sorted((user, 0, 0) for user in erased)


def test_payments_match_in_any_order_of_arrival(spark, tmp_path):
    referral = lambda r, t, hour: {"referral_id": r, "transaction_id": t, "referral_at": START + hour * HOUR}
    payment = lambda t, status, hour: {"transaction_id": t, "transaction_status": status, "transaction_at": START + hour * HOUR}
    batches = [
        ([referral("a", "t", 1), referral("b", "t", 2), referral("c", None, 0)], [payment("u", "paid", -5), payment("t", "VOID", 0)]),
        ([referral("d", "u", 3), referral("a", "t", 0)], [payment("t", "PAID", 9), payment("nobody", "PAID", 1)]),
        ([referral("a", "t", 1), referral("e", "none", 4)], [payment("t", "Paid", 7), payment("t", "PAID", 9)]),
    ]
    out, progress = str(tmp_path / "out"), str(tmp_path / "progress")
    for at, (referrals, paid) in enumerate(batches):
        tables = made_tables(spark, user_referrals=referrals, paid_transactions=paid)
        for name in ("user_referrals", "paid_transactions"):
            tables.get(name).drop(POS).coalesce(1).write.parquet(str(tmp_path / "in" / f"{name}.parquet" / f"batch-{at}"))
        if at != 1:  # the second batch waits for the third, and is then read file by file
            payments.run_payment_matching(spark, str(tmp_path / "in"), out, progress, max_files_per_trigger=1)
    want = {("a", "t", 0, 7), ("b", "t", 2, 7), ("d", "u", 3, -5), ("e", "none", 4, None)}
    hours = lambda time: None if time is None else int((time - START) / HOUR)
    state = lambda: sorted(((r[0], r[1], hours(r[2]), hours(r[3])) for r in payments.read_matches(spark, out).collect()), key=repr)
    assert state() == sorted(want, key=repr)
    # A batch that is repeated after a stop changes nothing.
    last = max(int(folder.name[2:]) for folder in (tmp_path / "out" / "current").glob("v=*"))
    part = F.pmod(F.xxhash64("transaction_id"), F.lit(payments.PARTS)).cast("int")
    repeated = spark.createDataFrame([("t", "b", START + 2 * HOUR, None), ("t", None, None, START + 7 * HOUR)], "transaction_id string, referral_id string, referral_at timestamp, paid_at timestamp")
    for batch_id in (last + 1, last + 1):
        payments.merge_into(out)(repeated.select(part.alias("part"), "*"), batch_id)
        assert state() == sorted(want, key=repr)


def plain_shared_columns(tables):
    """Pairs of columns by comparing sets of values; `tables` maps names to (columns, rows)."""
    held = {}
    for name, (columns, rows) in tables.items():
        for at, column in enumerate(columns):
            values = [row[at] for row in set(rows) if row[at] is not None]
            if all(type(v) in (int, str) for v in values):
                held[name, column] = values
    found = set()
    for (one, a), (other, b) in itertools.permutations(held.items(), 2):
        shared = set(a) & set(b)
        if shared:
            found.add((*one, *other, len(set(a)), len(shared), max(b.count(v) for v in shared)))
    return found


def test_shared_columns_of_made_tables(spark):
    rows = [(1, "1", "x"), (1, "1", "x"), (1, "2", ""), (2, None, "X"), (None, "", "x ")]
    others = [(1, 2, 0.5), (3, 2, 0.5), (3, 2, 1.5), (None, None, None)]
    tables = {"one": (["n", "a.b", "n_rows"], rows), "two": (["value", "column", "share"], others), "empty": (["n", "t"], [])}
    frames = {
        "one": spark.createDataFrame(rows, "n int, `a.b` string, n_rows string"), "two": spark.createDataFrame(others, "value long, column smallint, share double"),
        "empty": spark.createDataFrame([], "n int, t string"),
    }
    assert {tuple(r) for r in keys.shared_columns(frames).collect()} == plain_shared_columns(tables)
    assert keys.shared_columns({"no keys": spark.createDataFrame([(0.5,)], "share double")}).count() == 0


def test_shared_columns_of_the_given_tables(spark, odd_dir):
    names, tables = ("user_referrals", "paid_transactions", "referral_rewards", "user_log_times"), {}
    for name in names:
        found = duckdb.sql(f"SELECT * FROM read_parquet('{odd_dir}/{name}.parquet')")
        tables[name] = (found.columns, found.fetchall())
    got = [tuple(r) for r in keys.join_key_discovery(spark, odd_dir, names).collect()]
    empty = {(t, c) for t, (columns, rows) in tables.items() for at, c in enumerate(columns) if all(row[at] is None for row in rows)}
    assert set(got) == plain_shared_columns(tables) and len(got) == len(set(got)) and not {g[:2] for g in got} & empty


def test_outlook_beats_shares_by_reward_and_transaction(spark, mid_dir):
    tables = read_tables(spark, mid_dir)
    found = outlook.outlook_of(tables).toPandas()
    assert found["referral_id"].is_unique and found["success_probability"].between(0, 1).all()
    ended = tables.user_referrals.select("referral_id", F.col("referral_reward_id").isNull().alias("r"), F.col("transaction_id").isNull().alias("t")).dropDuplicates(["referral_id"])
    ended = found[found["referral_status"] != outlook.PENDING].merge(ended.toPandas(), on="referral_id")
    outcome = (ended["referral_status"] == outlook.SUCCESSFUL).astype(float)
    shares = outcome.groupby([ended["r"], ended["t"]]).transform("mean")
    assert len(ended) >= 1000
    assert ((ended["success_probability"] - outcome) ** 2).mean() <= 1.05 * ((shares - outcome) ** 2).mean() + 0.005


def test_outlook_follows_a_clear_rule(spark):
    statuses = [{"id": 1, "description": outlook.PENDING}, {"id": 2, "description": outlook.SUCCESSFUL}, {"id": 3, "description": outlook.FAILED}, {"id": 4, "description": "other"}]
    referrals = [{"referral_id": f"e{k}", "referral_reward_id": k % 2 or None, "user_referral_status_id": 3 - k % 2, "referral_source": "Lead"} for k in range(1000)]
    referrals += [{"referral_id": f"p{k}", "referral_reward_id": k % 2 or None, "user_referral_status_id": 1, "transaction_id": "new", "referral_source": "unseen"} for k in range(4)]
    referrals += [{"referral_id": "x", "user_referral_status_id": 4}, {"referral_id": "y"}, referrals[0]]
    got = {r["referral_id"]: r["success_probability"] for r in outlook.outlook_of(made_tables(spark, user_referrals=referrals, user_referral_statuses=statuses)).collect()}
    assert len(got) == 1004 and all(got[f"p{k}"] > 0.9 if k % 2 else got[f"p{k}"] < 0.1 for k in range(4))
    pending = made_tables(spark, user_referrals=referrals[1000:1004], user_referral_statuses=statuses)
    assert {r["success_probability"] for r in outlook.outlook_of(pending).collect()} == {0.5}
