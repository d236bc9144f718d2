"""Cases that once gave wrong results: time zones, long chains, text in CSV, extreme referrers, restarts."""

import os
import random
import subprocess
import sys

from comparing import canon
from refwatch.operators.graph import connected_components
from refwatch.operators.joins import left_lookup
from refwatch.plans.report import read_report, write_report
from refwatch.plans.review import FEATURES, anomaly_scores
from refwatch.schemas import REPORT
from refwatch.streaming import jobs

LOCAL_TIME = """
from pyspark.sql import SparkSession
from refwatch.functions.time import localize_instant
from pyspark.sql import functions as F
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.sql.session.timeZone", "UTC").getOrCreate()
one = spark.range(1).select(F.timestamp_micros(F.lit(1704070800000000)).alias("t"))
print("at", one.select(localize_instant("t", F.lit("Asia/Jakarta")).cast("string")).first()[0])
"""


def test_local_times_ignore_the_operating_systems_zone():
    env = os.environ | {"TZ": "Asia/Jakarta", "PYTHONPATH": os.pathsep.join(sys.path)}
    said = subprocess.run([sys.executable, "-c", LOCAL_TIME], env=env, capture_output=True, text=True, timeout=200)
    assert "at 2024-01-01 08:00:00" in said.stdout


def test_a_long_chain_is_one_component(spark):
    names = [f"{k:04d}" for k in random.Random(2).sample(range(10_000), 300)]
    chain = spark.createDataFrame(list(zip(names, names[1:])), "a string, b string")
    assert {r["component"] for r in connected_components(chain, "a", "b").collect()} == {min(names)}


def test_a_broom_of_chains_takes_few_rounds(spark):
    # One hub with long chains hanging from it, and a ring apart from them.
    links = [("hub", f"c{c}-000") for c in range(9)] + [(f"c{c}-{k:03d}", f"c{c}-{k + 1:03d}") for c in range(9) for k in range(150)]
    links += [(f"r{k}", f"r{(k + 1) % 7}") for k in range(7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a string, b string"), "a", "b").collect()}
    assert found == {node: "r0" if node[0] == "r" else "c0-000" for link in links for node in link}


def test_missing_keys_match_nothing_when_spread(spark):
    left = spark.createDataFrame([(1, "a"), (2, None), (3, "b"), (4, None)], "n int, k string")
    right = spark.createDataFrame([("a", 10), (None, 20)], "k string, v int")
    got = left_lookup(left, right, "k", "k", ["v"], salt_nulls=True).select("n", "v").collect()
    assert canon(got) == canon([(1, 10), (2, None), (3, None), (4, None)])


def test_text_that_looks_like_null_survives_the_report_file(spark, tmp_path):
    row = dict.fromkeys(REPORT.fieldNames()) | {"referral_details_id": 101, "referee_name": "None", "referrer_homeclub": "NA", "referee_phone": "N/A"}
    report = spark.createDataFrame([tuple(row[c] for c in REPORT.fieldNames())], REPORT)
    write_report(report, str(tmp_path / "report"))
    assert read_report(spark, str(tmp_path / "report")).collect() == report.collect()


def test_an_extreme_referrer_ranks_first(spark):
    draw = random.Random(4)
    rows = [(f"m{k}", *[draw.random() for _ in FEATURES]) for k in range(200)] + [("extreme", 400.0, *[1.0] * (len(FEATURES) - 1))]
    features = spark.createDataFrame(rows, "referrer_id string, " + ", ".join(f"{c} double" for c in FEATURES))
    assert anomaly_scores(features).first()["referrer_id"] == "extreme"


def test_a_second_run_of_a_stream_adds_nothing(spark, small_dir):
    first = canon(jobs.streaming_log_rollup(spark, small_dir).collect())
    assert canon(jobs.streaming_log_rollup(spark, small_dir).collect()) == first
