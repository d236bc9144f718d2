"""Collocations against counts of all phrases."""

import random
import re
from collections import Counter

import pytest

from refwatch.llm.collocations import collocations


def expected(rows, min_count, covered, top):
    counts, sizes = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang] += len(words)
            counts.update((lang, *words[at : at + n]) for n in range(1, 6) for at in range(len(words) - n + 1))
    often = {p: a for p, a in counts.items() if a >= min_count and len(p) > 2}
    out = []
    for (lang, *words), a in often.items():
        inside = [b for (other, *longer), b in often.items() if other == lang and len(longer) > len(words)
                  and any(longer[k : k + len(words)] == words for k in range(len(longer)))]
        if any(100 * b >= covered * a for b in inside):
            continue
        cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, left, right = min((1000 * a * sizes[lang] // (le * ri), k, le, ri) for k, (le, ri) in enumerate(cuts))
        out.append((lang, -score, -a, " ".join(words).encode(), left, right, sizes[lang]))
    ranked, rank = set(), Counter()
    for lang, score, a, phrase, left, right, n in sorted(out):
        rank[lang] += 1
        if rank[lang] <= top:
            ranked.add((lang, rank[lang], phrase.decode(), -a, left, right, n, -score))
    return ranked


@pytest.mark.parametrize(("seed", "shard_bytes", "covered"), [(1, 10**7, 100), (2, 200, 100), (3, 2000, 60)])
def test_collocations_equal_a_count_of_all_phrases(spark, seed, shard_bytes, covered):
    # The three sizes give shards with a share of the least count, with single occurrences added up, and both.
    draw = random.Random(seed)
    word = lambda: draw.choice(["The", "cat", "sat", "on", "é", "É", "mat", "a\x1cb", "x" * 300]) if draw.random() < 0.9 else f"w{draw.randrange(40)}"
    rows = []
    for _ in range(400):
        words = [word() for _ in range(draw.randint(0, 25))]
        if draw.random() < 0.5:
            words[3:3] = ["New", "York", "city", "hall"]
        rows.append((draw.choice(["en", "en", "en", "fr", None]), "".join(w + draw.choice(["  ", " ", "\t", " ", ", ", ".\n"]) for w in words)))
    rows += [("en", None), ("de", ""), ("en", "hot dog " * 3000), (None, "."), *rows[:30]]
    docs = spark.createDataFrame([(lang, text, 1, 2) for lang, text in rows], "lang string, text string, phrase int, n int").repartition(7)
    got = set(map(tuple, collocations(docs, min_count=12, covered=covered, top=40, shard_bytes=shard_bytes).collect()))
    assert got == expected(rows, 12, covered, 40)


def test_languages_of_unknown_size_are_counted_too(spark, monkeypatch):
    monkeypatch.setattr("refwatch.llm.collocations.KNOWN_SIZES", 1)
    rows = [(lang, f"hot dog {k}, big red bus") for k in range(30) for lang in ("en", "fr", None) for _ in range(1 + (lang == "en"))]
    got = set(map(tuple, collocations(spark.createDataFrame(rows, "lang string, text string").repartition(4), min_count=30).collect()))
    assert got == expected(rows, 30, 100, 2000) and len({row[0] for row in got}) == 3


def test_no_documents_give_no_collocations(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
