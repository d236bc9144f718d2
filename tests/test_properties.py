"""Property tests: title case and ISO time text on generated inputs."""

from __future__ import annotations

import datetime as dt

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from refwatch.functions.text import title_case
from refwatch.functions.time import format_iso_instant, parse_iso_instant

# Letters with simple one-to-one case mappings, digits, spaces and punctuation.
ALPHABET = "abcxyzABCXYZáéíóúÁÉÍÓÚäöüÄÖÜñÑçÇ0123456789 '-.,_/"


def run_title(text: str) -> str:
    """Independent statement of the rule: each maximal run of letters gets its
    first letter upper-cased and the rest lower-cased."""
    return regex.sub(r"\p{L}+", lambda m: m.group(0)[0].upper() + m.group(0)[1:].lower(), text)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=30))
def test_title_case_matches_the_run_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string").select("s", title_case("s").alias("t"))
    for row in df.collect():
        assert row.t == run_title(row.s)
        assert len(row.t) == len(row.s)


instants = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2060, 12, 31)).map(
    lambda d: d.replace(microsecond=d.microsecond // 1000 * 1000, tzinfo=dt.timezone.utc)
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(instants, min_size=1, max_size=30))
def test_iso_text_round_trips(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t timestamp").withColumn("text", format_iso_instant("t"))
    rows = df.withColumn("back", parse_iso_instant("text")).collect()
    for r in rows:
        assert r.back == r.t
        assert r.text.endswith("Z") and ("." not in r.text or len(r.text.split(".")[1]) in (3, 4))
