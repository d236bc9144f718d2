"""Duplicate and benchmark search against brute force over small made-up texts."""

import random
import re

import pytest

from corpus_pipeline import without_near_duplicates
from refwatch.llm.decontaminate import benchmark_overlap
from refwatch.llm import jaccard_join
from refwatch.llm.jaccard_join import similar_groups
from refwatch.llm.line_dedup import drop_shared_lines
from refwatch.llm.substring_dedup import drop_repeated_passages

BLANK = re.compile(r"[\x20\x09-\x0D]+")


def words_of(text):
    return [w for w in BLANK.split(text or "") if w]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_texts(seed, count=90):
    """Random texts with shared passages, near copies, exact copies and odd rows."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 3)))
    passages = [[word() for _ in range(draw.randint(9, 30))] for _ in range(5)]
    texts = []
    for at in range(count):
        if texts and draw.random() < 0.4:
            words = list(draw.choice(texts))
            for _ in range(draw.randint(0, 5)):
                if words:
                    words[draw.randrange(len(words))] = word()
        else:
            words = [word() for _ in range(draw.choice([0, 1, 3, 12, 13, 14, 40, 150]))]
            if draw.random() < 0.5:
                spot = draw.randint(0, len(words))
                words[spot:spot] = draw.choice(passages)
        texts.append(words)
    rows = [(at, draw.choice([" ", "\n", " \t"]).join(words)) for at, words in enumerate(texts)]
    return rows + [(1000, None), (1001, ""), (1002, " \n "), (rows[5][0], rows[5][1]), (None, rows[6][1])]


def order(row_id):
    return float("inf") if row_id is None else row_id


@pytest.mark.parametrize("seed", [1, 2])
def test_passages_that_an_earlier_document_holds_go(make_docs, seed):
    rows = made_up_texts(seed)
    got = sorted(map(tuple, drop_repeated_passages(make_docs(rows, extra=True)).select("doc_id", "n_words", "n_removed", "text").collect()), key=repr)
    first = {}
    for row_id, text in rows:
        words = words_of(text)
        for at in range(len(words) - 12):
            window = tuple(words[at : at + 13])
            first[window] = min(first.get(window, order(row_id)), order(row_id))
    want = []
    for row_id, text in rows:
        words = words_of(text)
        gone = {at + k for at in range(len(words) - 12) if first[tuple(words[at : at + 13])] < order(row_id) for k in range(13)}
        want.append((row_id, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert got == sorted(want, key=repr)


def edited_copies(seed, count, most):
    """Copies of one made-up text with up to `most` words changed, so that only some pairs are similar."""
    draw = random.Random(seed)
    rows, base = [], [f"w{k}" for k in range(200)]
    for row_id in range(count):
        words = base.copy()
        for at in draw.sample(range(200), draw.randint(2, most)):
            words[at] = f"x{draw.randrange(10**6)}"
        rows.append((row_id, " ".join(words)))
    return rows


@pytest.mark.parametrize("rows", [made_up_texts(3, 140), made_up_texts(4, 140), made_up_texts(5, 140), edited_copies(6, 150, 9)])
def test_similar_documents_share_a_component(make_docs, rows):
    got = sorted(map(tuple, similar_groups(make_docs(rows, extra=True)).select("doc_id", "n_shingles", "component_id").collect()), key=repr)
    sets = []
    for _, text in rows:
        words = words_of(lower(text))
        sets.append({tuple(words[at : at + 5]) for at in range(max(1, len(words) - 4))} if words else set())
    parent = {row_id: row_id for row_id, _ in rows}

    def root(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                one, two = sorted((root(rows[a][0]), root(rows[b][0])), key=order)
                parent[two] = one
    assert got == sorted([(row_id, len(s), root(row_id)) for (row_id, _), s in zip(rows, sets)], key=repr)


def test_copies_are_not_compared_with_each_other(make_docs, monkeypatch):
    texts = [text for _, text in edited_copies(8, 10, 9)]
    compared, flat_map = [], jaccard_join.flat_map

    def counting(frame, function, schema):
        if "text_a" in frame.columns:
            compared.append(frame.count())
        return flat_map(frame, function, schema)

    monkeypatch.setattr(jaccard_join, "flat_map", counting)
    groups = {row.doc_id: row.component_id for row in similar_groups(make_docs(list(enumerate(texts * 12)))).collect()}
    assert all(groups[row_id] == groups[row_id % 10] for row_id in groups)
    assert 0 < sum(compared) <= 10 * 9


def test_documents_that_share_many_cells_meet_once(spark):
    cells = [(key, doc, 50, doc, 1) for key in range(100) for doc in (1, 2)] + [(key, 10 + key, 5000, 10 + key, 1) for key in range(100)]
    members = spark.createDataFrame(cells, "key long, id long, n int, part long, most long")
    bits = members.selectExpr("id", *[f"0L as {name}" for name in jaccard_join.BITS]).distinct()
    assert [tuple(row) for row in jaccard_join.apart_pairs(members, bits, 80).where("b < 10").collect()] == [(1, 2)]


def test_one_row_of_each_group_stays_whatever_its_id(spark, make_docs):
    a, b, c, d, e = (" ".join(f"{name}{k}" for k in range(40)) for name in "abcde")
    rows = [(7, a), (3, a), (3, a), (3, b), (None, a), (None, c), (None, c), (None, d), (9, d), (None, e), (None, None), (None, "")]
    got = without_near_duplicates(spark, make_docs(rows, extra=True), "")
    assert got.columns == make_docs(rows, extra=True).columns
    want = [(3, a), (3, b), (None, c), (9, d), (None, e), (None, None), (None, "")]
    assert sorted(map(tuple, got.select("doc_id", "text").collect()), key=repr) == sorted(want, key=repr)


def test_lines_stay_only_in_the_first_document(make_docs):
    lines = ["  The common line ", "the COMMON line\t", "short", "Été is not Cut", "a line of its own %d", ""]
    draw = random.Random(7)
    rows = [(k, "\n".join(draw.choice(lines).replace("%d", str(k)) for _ in range(draw.randint(1, 8)))) for k in range(40)]
    rows += [(100, None), (101, ""), (102, "x" * 200_000 + "\nthe common line"), (3, rows[3][1]), (None, "the common line\nend")]
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    holders = {}
    for row_id, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(order(row_id))
    want = []
    for row_id, text in rows:
        own = (text or "").split("\n")
        kept = [x for x in own if len(key(x)) < 10 or len(holders[key(x)]) < 2 or min(holders[key(x)]) == order(row_id)]
        want.append((row_id, len(own), len(own) - len(kept), "\n".join(kept)))
    got = drop_shared_lines(make_docs(rows, extra=True)).select("doc_id", "n_lines", "n_dropped", "text").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_benchmark_passages_are_found(spark, make_docs):
    rows = made_up_texts(11, 120)
    draw = random.Random(12)
    items = [(9, None), (10, "!!"), (11, "ab"), (None, "a b")]
    for k in range(40):
        words = re.sub(r"[^0-9a-zé]", " ", lower(draw.choice(rows)[1])).split()
        spot = draw.randint(0, max(0, len(words) - 1))
        items.append((k + 20, "-".join(words[spot : spot + draw.choice([2, 7, 13, 14, 30])]).upper().replace("É", "é")))
    items.append(items[5])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    plain = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    want = []
    for row_id, text in rows:
        words, hit, found = plain(text), set(), set()
        for item_id, item in items:
            iw = plain(item)
            size = min(13, len(iw))
            for at in range(len(iw) - size + 1) if size else ():
                for spot in range(len(words) - size + 1):
                    if words[spot : spot + size] == iw[at : at + size]:
                        hit |= set(range(spot, spot + size))
                        found |= {str(item_id)} - {"None"}
        want.append((row_id, len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)))
    got = benchmark_overlap(make_docs(rows, extra=True), benchmark).select("doc_id", "n_words", "n_hit", "items", "contaminated").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("rows", [[], [(None, None)], [(1, ""), (1, "")]])
def test_empty_tables_and_texts(spark, make_docs, rows):
    docs, none = make_docs(rows), spark.createDataFrame([], "item_id long, text string")
    for found in (drop_repeated_passages(docs), similar_groups(docs), drop_shared_lines(docs), benchmark_overlap(docs, none)):
        assert len(found.collect()) == len(rows)
