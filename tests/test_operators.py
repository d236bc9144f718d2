"""Generic operators: first-copy distinct, column-wise latest, numbering and lookups."""

from __future__ import annotations

from pyspark.sql import functions as F

from refwatch.operators.joins import Lookup, left_lookup, lookups_in_order
from refwatch.operators.numbering import number_rows
from refwatch.operators.rows import distinct_first, distinct_first_of_few, latest_non_null, order_nulls_last
from refwatch.sources.tables import POS, positioned


def test_distinct_first_keeps_first_position(spark):
    df = positioned(spark.createDataFrame([("a", 1, 0), ("b", 2, 1), ("a", 1, 2), (None, None, 3), (None, None, 4)],
                                          "k string, v int, p int"), "p").drop("p")
    out = {(r.k, r.v): r[POS].row for r in distinct_first(df).collect()}
    assert out == {("a", 1): 0, ("b", 2): 1, (None, None): 3}


def test_latest_non_null_mixes_snapshots(spark):
    # Member snapshots made up for the test: the newest has a null phone, one has a null expiry.
    rows = [("m1", "p-old", "2024-01-01", 0), ("m1", None, "2024-06-01", 1), ("m1", "p-late", None, 2),
            ("m2", None, None, 3), (None, "x", "2024-01-01", 4)]
    df = positioned(spark.createDataFrame(rows, "k string, phone string, d string, p int"), "p")
    df = df.withColumn("d", F.to_date("d"))
    out = latest_non_null(df, "k", order_nulls_last(F.col("d")), ["phone", "d"])
    got = {r.k: (r.phone, r.d and r.d.isoformat()) for r in out.collect()}
    # The null-expiry row counts as latest, so its phone wins; expiry comes from another row.
    assert got == {"m1": ("p-late", "2024-06-01"), "m2": (None, None)}


def test_number_rows_gap_free_and_partition_independent(spark):
    df = positioned(spark.range(0, 5000).withColumn("p", (F.col("id") * 7919) % 5003), "p")
    a = number_rows(df, [F.col(POS)], id_col="n", start=101, bucket_rows=512)
    b = number_rows(df.repartition(13), [F.col(POS)], id_col="n", start=101, bucket_rows=300)
    got_a = sorted((r.p, r.n) for r in a.select("p", "n").collect())
    got_b = sorted((r.p, r.n) for r in b.select("p", "n").collect())
    assert got_a == got_b
    assert [n for _, n in got_a] == list(range(101, 5101))


def test_left_lookup_null_keys_never_match(spark):
    left = positioned(spark.createDataFrame([("a", 0), (None, 1), ("A", 2), ("z", 3)], "k string, p int"), "p")
    right = spark.createDataFrame([("a", 1), ("a", 2), (None, 9)], "key string, v int")
    for salt_nulls in (True, False):
        out = left_lookup(left, right, "k", "key", ["v"], salt_nulls=salt_nulls)
        got = sorted((r.p, r.v) for r in out.collect())
        assert got == [(0, 1), (0, 2), (1, None), (2, None), (3, None)]


def test_numbered_rows_come_in_order_and_keep_the_columns_asked_for(spark):
    df = positioned(spark.range(0, 3000).withColumn("p", (F.col("id") * 7919) % 3001), "p").repartition(7)
    got = number_rows(df, [F.col(POS)], id_col="n", start=1, bucket_rows=100, columns=["p"])
    assert got.columns == ["p", "n"]
    rows = [(r.p, r.n) for r in got.collect()]
    assert [n for _, n in rows] == list(range(1, 3001)) and rows == sorted(rows)


def test_few_copies_are_dropped_without_moving_the_other_rows(spark):
    rows = [(f"k{i}", i % 5 or None, i) for i in range(200)] + [("k3", 3, 200), ("k10", None, 201), (None, None, 202), (None, None, 203)]
    df = positioned(spark.createDataFrame(rows, "k string, v int, p int"), "p").drop("p")
    few = distinct_first_of_few(df)
    assert sorted(few.collect(), key=str) == sorted(distinct_first(df).collect(), key=str)
    plan = few._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("LeftAnti") < plan.index("Aggregate")  # the rows without copies are not grouped


def exchanges_of(plan, column):
    """How many shuffles below ``plan`` carry ``column``."""
    own = "Exchange" in plan.nodeName() and "Broadcast" not in plan.nodeName() and f"{column}#" in plan.output().mkString(" ")
    children = plan.children()
    return int(own) + sum(exchanges_of(children.apply(i), column) for i in range(children.size()))


def test_lookups_in_order_join_like_single_lookups_and_move_each_row_once(spark):
    rows = [(f"text {i}", f"a{i % 7}" if i % 4 else None, f"b{i % 11}" if i % 3 else None, i) for i in range(300)]
    raw = positioned(spark.createDataFrame(rows, "wide string, a string, b string, p int"), "p").drop("p")
    left = raw.where("wide != 'text 8'")  # a position that only the keys hold
    one = spark.createDataFrame([("a1", 1, True), ("a2", None, False), ("a9", 3, True), (None, 4, True)], "k string, v int, w boolean")
    many = positioned(spark.createDataFrame([("b1", 5, 2), ("b1", 6, 1), ("b2", None, 3), (None, 8, 4)], "k string, x int, q int"), "q")
    many = many.select("k", "x", F.col(POS).alias("many_pos"))
    single, fanned = Lookup(one, "a", "k", ["v", "w"], {"w": "renamed"}), Lookup(many, "b", "k", ["x", "many_pos"])
    adaptive, broadcast = "spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold"
    before = {c: spark.conf.get(c) for c in (adaptive, broadcast)}
    try:
        spark.conf.set(adaptive, "false")
        spark.conf.set(broadcast, "-1")
        got = lookups_in_order(left, raw, [single], fanned, "many_pos")
        expected = fanned.join(single.join(left)).select(*got.columns).orderBy(POS, "many_pos")
        assert got.collect() == expected.collect()
        assert exchanges_of(got._jdf.queryExecution().executedPlan(), "wide") == 1
        assert exchanges_of(expected._jdf.queryExecution().executedPlan(), "wide") == 3
    finally:
        for c, value in before.items():
            spark.conf.set(c, value)
