"""Quality rules against plain counts and planted outliers."""

import random
import re

from refwatch.llm.outliers import judge_quality


def counts(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = {}
    for at in range(len(words) - 7):
        windows.setdefault(tuple(words[at : at + 8]), []).append(at)
    repeated = {at + k for spots in windows.values() if len(spots) > 1 for at in spots for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_and_outliers(spark):
    draw = random.Random(1)
    word = lambda: "".join(draw.choice("abcdefghé") for _ in range(draw.randint(2, 8)))
    clean = lambda: " ".join(word() + draw.choice(["", "", ".\n"]) for _ in range(draw.randint(30, 200)))
    rows = [(k, clean(), draw.choice(["en", "de", None]), draw.choice(["a", "b"])) for k in range(900)]
    # Texts made up to fail: symbols after each word, capitals only, repeats, and odd rows.
    rows += [(1000 + k, " ".join(w + "###" for w in clean().split()), "en", "a") for k in range(60)]
    rows += [(2000, clean().upper(), "de", "b"), (3000, "one two three four five six seven eight " * 9, "en", "a")]
    rows += [(3001, None, "en", "a"), (3002, "", None, None), (3003, "few words", "en", "a"), (3004, " \n\na\na\n", "xx", "z")]
    rows += [(5, clean(), "new", "alone"), (4000, clean() * 3 + "y" * 100_000, "en", "a")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, source string, distance int")
    got = judge_quality(docs).collect()
    assert sorted((r[:6] for r in got), key=repr) == sorted(((r[0], *counts(r[1])) for r in rows), key=repr)
    for r in got:
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])
        if r["doc_id"] < 1000:
            assert r["kept"]
        elif r["doc_id"] < 4000:
            assert not r["kept"]
    assert judge_quality(docs.limit(0)).count() == 0


def test_a_growing_source_keeps_its_verdicts(spark):
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdefghi") for _ in range(draw.randint(2, 8)))
    clean = lambda: " ".join(word() for _ in range(draw.randint(30, 120)))
    # Texts made up to fail carry a symbol after each word.
    small = [(k, clean(), "en", "small") for k in range(190)] + [(190 + k, " ".join(w + "#" for w in clean().split()), "en", "small") for k in range(5)]
    others = [(1000 + k, clean(), "en", "large") for k in range(600)]
    more = [(5000 + k, clean(), "en", "small") for k in range(20)]
    schema = "doc_id long, text string, lang string, source string"
    verdicts = lambda rows: {r["doc_id"]: r["kept"] for r in judge_quality(spark.createDataFrame(rows, schema), with_text=False).collect() if r["doc_id"] < 1000}
    before = verdicts(small + others)
    assert before == {k: k < 190 for k in range(195)}
    assert verdicts(small + others + more) == before
