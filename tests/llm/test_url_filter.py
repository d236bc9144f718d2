"""URL verdicts against plain Python over made-up URLs."""

import random
import re

import pytest

from refwatch.llm import url_filter
from refwatch.llm.url_filter import judged_urls, merged_branches, path_templates

RULE = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def rule_for(host, path):
    fit = [r for r in RULE if re.fullmatch(r"(?s)(.*\.)?" + re.escape(r.split("/")[0]), host) and path.startswith(r[r.index("/") :])]
    return max(fit, key=len, default=None)


def test_rules_and_parts(spark):
    urls = [
        None, "", "no-scheme.org/x", "http://", "HTTP://Shop.EXAMPLE.org/en/12?x=/es/", "http://example.org/en/2#a", "http://example.org/ES/1", "http://example.org",
        "http://badexample.org/es/1", "http://x.com/de/1", "http://com/de/", "http://x.com/de", "http://x.com?/de/", "a://b://c.com/fr/", "http://É.com/fr/\n", "http://x.net/" + "a/" * 20_000,
    ]
    pages = spark.createDataFrame([(k, u, "old", 1) for k, u in enumerate(urls * 2)], "page_id long, url string, host string, template int")
    rows = judged_urls(pages).collect()
    assert sorted(r["page_id"] for r in rows) == list(range(2 * len(urls)))
    for row in rows:
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", row["url"] or "")
        host, path = parts.groups() if parts else ("", "")
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        assert (row["host"], row["path"]) == (host, path)
        assert row["rule"] == rule_for(host, path)
        assert row["verdict"] == RULE.get(row["rule"], row["verdict"]) and row["verdict"] in ("allow", "block")
    assert judged_urls(pages.limit(0)).collect() == []


def tree(rows, above, template="", level=0):
    """{path: (template, purity)} for the (path, segments, bad) below one branch."""
    if level == url_filter.DEPTH:
        return {path: (template, above) for path, _, _ in rows}
    ended = {path: (template, above) for path, segments, _ in rows if len(segments) <= level}
    rest = [(path, segments, bad, segments[level] if level + 1 < url_filter.DEPTH else "/".join(segments[level:])) for path, segments, bad in rows if len(segments) > level]
    names = [r[3] for r in rest]
    keep = {s for s in set(names) if names.count(s) >= max(url_filter.KEPT_URLS, url_filter.KEPT_SHARE * len(rest))}
    rest = [(path, segments, bad, s if s in keep else "*") for path, segments, bad, s in rest]
    branches = [{"segment": s, "bad": sum(r[2] is True for r in rest if r[3] == s), "good": sum(r[2] is False for r in rest if r[3] == s)} for s in {r[3] for r in rest}]
    (found,) = merged_branches(above, branches)
    for name, purity in {(b["name"], b["purity"]) for b in found.values()}:
        ended |= tree([r[:3] for r in rest if found[r[3]]["name"] == name], purity, f"{template}/{name}", level + 1)
    return ended


@pytest.mark.parametrize("seed", [1, 2])
def test_templates_equal_a_tree_built_for_each_host(spark, seed):
    draw = random.Random(seed)
    rows = []
    for _ in range(3000):
        kind = draw.choice(["buy", "buy", "news", "blog", "*"])
        path = f"/{kind}/" + "/".join([draw.choice("abc"), str(draw.randrange(500))] * draw.randint(0, 4)) + draw.choice(["", "/"])
        rows.append((draw.choice(["a", "a", "a", "b", ""]), path, draw.choice([None, draw.random() < (0.95 if kind == "buy" else 0.1)])))
    labels = [bad for _, _, bad in rows if bad is not None]
    overall, want = sum(labels) / len(labels), {}
    for host in {r[0] for r in rows}:
        own = [(path, [s for s in path.split("/") if s], bad) for h, path, bad in rows if h == host]
        bad, n = sum(r[2] is True for r in own), sum(r[2] is not None for r in own)
        want |= {(host, path): v for path, v in tree(own, (bad + url_filter.PRIOR_URLS * overall) / (n + url_filter.PRIOR_URLS)).items()}
    got = {(r["host"], r["path"]): (r["template"], r["purity"]) for r in path_templates(spark.createDataFrame(rows, "host string, path string, bad boolean")).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-9 for k in want)


def test_held_out_urls_are_judged_like_the_others_of_their_kind(spark):
    draw = random.Random(3)
    rows = [(f"h{draw.randrange(5)}", f"/{kind}/{draw.randrange(10**6)}", kind) for kind in draw.choices(["spam", "news", "docs"], k=2000)]
    told = [(host, path, kind == "spam" if draw.random() < 0.5 else None) for host, path, kind in rows]
    found = {(r["host"], r["path"]): r["purity"] > url_filter.REJECT for r in path_templates(spark.createDataFrame(told, "host string, path string, bad boolean")).collect()}
    assert all(found[host, path] == (kind == "spam") for host, path, kind in rows)
