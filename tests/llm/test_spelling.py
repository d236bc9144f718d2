"""Spelling groups against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from refwatch.llm.spelling import one_edit, spelling_groups, spelling_variants, word_counts


def edited(word):
    """All words one edit away, over the letters of the test."""
    cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in "abmyé"} | {a + c + b[1:] for a, b in cuts if b for c in "abmyé"}
    return out - {word}


def groups(counts, ratio=5):
    """The expected row of each word."""
    near = {w: sorted((v for v in edited(w) if v in counts), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: v[0] if v and counts[v[0]] >= ratio * counts[w] else None for w, v in near.items()}
    rows = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_a_search_of_all_edits(spark, seed):
    draw = random.Random(seed)
    # a, m and y are in one group of letters; the words are short, so that many are near or hold the same letters.
    words = {"".join(draw.choice("abmyé") for _ in range(draw.randint(1, 7))) for _ in range(700)}
    words |= {"ab" * 300, "ab" * 300 + "a", "ba" * 300, "a" * 33, "a" * 32, "a" * 31 + "b"}
    counts = {w: draw.choice([5, 6, 6, 30, 31, 200, 1000, 5000]) for w in words}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert set(map(tuple, spelling_groups(table).collect())) == groups(counts)


def test_one_edit():
    for word in ["", "a", "ab", "aab", "abab"]:
        for other in ["", "a", "b", "ab", "ba", "abb", "aab", "abab", "baba", "ababa"]:
            assert one_edit(word, other) == (other in edited(word)), (word, other)


def test_words_are_counted_over_whole_texts(make_docs):
    texts = [None, "", "Straße STRASSE straße-Écoles écoles", "x " * 50_000 + "lastword", "lastWORD LASTword", "lastword"]
    rows = [*enumerate(texts), (5, "lastword"), (None, "lastword")]
    want = Counter(w for _, t in rows for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    got = {r["word"]: r["n"] for r in word_counts(make_docs(rows, extra=True), min_chars=6, min_count=2).collect()}
    assert got == {w: n for w, n in want.items() if len(w) >= 6 and n >= 2}
    assert spelling_variants(make_docs([(1, None)])).collect() == []
