"""Groups spelling variants: rare words that are one edit away from a much more common one."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refwatch.llm.texts import LOWER, with_ids
from refwatch.session import drop_table, materialize, store_table

LETTERS = re.compile("[a-zÀ-ÿ]+")
#: A letter belongs to the group "code point modulo GROUPS", which sets the most common letters apart.
GROUPS = 12
#: The counts of so many groups, the top of the trie, say which task holds a word.
TOP = 4
#: Distinct words that a task counts before it hands them on.
COUNTED = 400_000
#: Words looked up at once, and pairs verified at once.
ASKED, PAIRS = 100_000, 200_000
#: Longer words are compared one by one.
SHORT = 32
WIDE = np.int64(2**32)


def word_counts(docs: DataFrame, min_chars: int = 6, min_count: int = 5) -> DataFrame:
    """`word` and its number of occurrences `n` over all texts: runs of letters up to U+00FF, A-Z in lower case."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter()

        def rows():
            kept = {word: n for word, n in held.items() if len(word) >= min_chars}
            return pa.RecordBatch.from_pydict({"word": pa.array(kept.keys(), pa.string()), "n": pa.array(kept.values(), pa.int64())})

        for batch in batches:
            for text in batch.column("text"):
                held.update(LETTERS.findall(text.as_py().translate(LOWER).decode("utf-8", "replace")))
                if len(held) >= COUNTED:
                    yield rows()
                    held.clear()
        yield rows()

    counted = with_ids(docs).select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def letter_counts(words: pa.Array) -> np.ndarray:
    """How many letters of each group a word has, a row for each word."""
    each = [word.encode("latin-1") for word in words.to_pylist()]
    owner = np.repeat(np.arange(len(each)), [len(word) for word in each])
    cells = owner * GROUPS + np.frombuffer(b"".join(each), np.uint8) % GROUPS
    return np.bincount(cells, minlength=len(each) * GROUPS).reshape(-1, GROUPS)


def top_key(counts: np.ndarray) -> np.ndarray:
    return np.bitwise_or.reduce([(counts[:, g] & 0xFFFF) << (16 * g) for g in range(TOP)]).astype(np.int64)


def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word once to be found (`asks` 0), and once for every top of the trie that a search for it may enter.

    There `asks` is 1, 2 if one surplus is spent by then, or 3 if one deficit is spent too.
    """
    tops = [((), ()), *(((g,), ()) for g in range(TOP)), *(((g,), (h,)) for g, h in combinations(range(TOP), 2))]
    for batch in batches:
        counts = letter_counts(batch.column("word"))
        own = np.arange(len(counts)), counts, 0
        moved = []
        for up, down in tops:
            near = counts.copy()
            near[:, up] += 1
            near[:, down] -= 1
            able = np.flatnonzero((near >= 0).all(axis=1))
            moved.append((able, near[able], 1 + len(up) + len(down)))
        for rows, near, asks in [own, *moved]:
            yield pa.RecordBatch.from_arrays(
                [*(c.take(pa.array(rows)) for c in batch.columns), pa.array(top_key(near)), pa.array(np.full(len(rows), asks, np.int32))],
                ["word", "n", "key", "asks"],
            )


class Trie:
    """Words arranged by their letter counts: the top, known by its key, and a level for each further group of letters.

    A level lists its nodes as (parent, count), sorted, so that many words go down at once.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.tops, node = np.unique(keys, return_inverse=True)
        self.levels = []
        for g in range(TOP, GROUPS):
            nodes, node = np.unique(node * WIDE + counts[:, g], return_inverse=True)
            self.levels.append(nodes)
        self.order = np.argsort(node, kind="stable")
        self.first = np.searchsorted(node[self.order], np.arange(len(self.levels[-1]) + 1))

    def search(self, keys: np.ndarray, counts: np.ndarray, asks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of an asking row and a word with the same letter counts, or with one letter more, or with one more in
        one group and then one fewer in a later group. Asked both ways, that finds each pair of near words once."""
        for spent in (1, 2, 3):
            who = np.flatnonzero(asks == spent)
            node = np.minimum(np.searchsorted(self.tops, keys[who]), len(self.tops) - 1)
            found = self.tops[node] == keys[who]
            if found.any():
                yield from self.descend(counts, 0, who[found], node[found], spent < 2, spent < 3)

    def descend(self, counts, level, who, node, surplus, deficit):
        if level == len(self.levels):
            yield from self.leaves(who, node)
            return
        nodes = self.levels[level]
        for spent in [0] + [1] * surplus + [-1] * (deficit and not surplus):
            wanted = node * WIDE + counts[who, TOP + level] + spent
            at = np.minimum(np.searchsorted(nodes, wanted), len(nodes) - 1)
            found = nodes[at] == wanted
            if found.any():
                yield from self.descend(counts, level + 1, who[found], at[found], surplus and spent != 1, deficit and spent != -1)

    def leaves(self, who, node):
        """The words of each leaf, PAIRS at a time at most."""
        sizes = self.first[node + 1] - self.first[node]
        ends = np.cumsum(sizes)
        for start in range(0, int(ends[-1]), PAIRS):
            pair = np.arange(start, min(start + PAIRS, int(ends[-1])))
            row = np.searchsorted(ends, pair, side="right")
            yield who[row], self.order[self.first[node[row]] + pair - (ends[row] - sizes[row])]


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes one word the other."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    short = min(len(a), len(b))
    head = next((k for k in range(short) if a[k] != b[k]), short)
    return a[head + (len(a) >= len(b)) :] == b[head + (len(b) >= len(a)) :]


def letters_of(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lengths, and the letters of short words from the left and from the right."""
    each = [word.encode("latin-1") for word in words.to_pylist()]
    fit = [word if len(word) <= SHORT else b"" for word in each]
    matrix = lambda rows: np.array(rows, f"S{SHORT}").view(np.uint8).reshape(len(rows), SHORT)
    return np.array([len(word) for word in each]), matrix(fit), matrix([word[::-1] for word in fit])


def near_words(words: pa.RecordBatch, asking: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (row of `asking`, row of `words`) that are one edit apart; see Trie.search for which side finds which."""
    word, ask = words.column("word"), asking.column("word")
    counts_w, counts_a = letter_counts(word), letter_counts(ask)
    size_w, left_w, right_w = letters_of(word)
    size_a, left_a, right_a = letters_of(ask)
    trie = Trie(words.column("key").to_numpy(), counts_w)
    for a, w in trie.search(asking.column("key").to_numpy(), counts_a, asking.column("asks").to_numpy()):
        longest = np.maximum(size_a[a], size_w[w])
        left, right = left_a[a] != left_w[w], right_a[a] != right_w[w]
        near = left.any(axis=1) & (left.argmax(axis=1) + right.argmax(axis=1) >= longest - 1)
        for k in np.flatnonzero(longest > SHORT):
            near[k] = one_edit(ask[int(a[k])].as_py(), word[int(w[k])].as_py())
        a, w = a[near], w[near]
        # Words with the same letter counts find each other: only the smaller one's search counts.
        twice = (counts_a[a] == counts_w[w]).all(axis=1)
        once = ~twice | pc.less(ask.take(pa.array(a)), word.take(pa.array(w))).to_numpy(zero_copy_only=False)
        yield a[once], w[once]


def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words among rows sorted by key, in which the words to be found come before those that ask.

    Only words of one key need to be in memory at once.
    """
    found, asking = [], []

    def pairs():
        words, asked = (pa.Table.from_batches(rows).combine_chunks().to_batches() for rows in (found, asking))
        if words and asked:
            for a, w in near_words(words[0], asked[0]):
                ask, word = asked[0].take(pa.array(a)), words[0].take(pa.array(w))
                for one, other in ((ask, word), (word, ask)):
                    yield pa.RecordBatch.from_arrays([one["word"], other["word"], other["n"]], ["word", "near", "near_n"])

    for batch in batches:
        to_find = pc.equal(batch.column("asks"), 0)
        found.append(batch.filter(to_find))
        asking.append(batch.filter(pc.invert(to_find)))
        if sum(rows.num_rows for rows in asking) >= ASKED:
            yield from pairs()
            last = batch.column("key")[-1]
            found, asking = [rows.filter(pc.equal(rows.column("key"), last)) for rows in found], []
            found = [rows for rows in found if rows.num_rows] or [batch.slice(0, 0)]
    if asking:
        yield from pairs()


def spelling_groups(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Each of the `words` (`word`, unique, and its count `n`) with the more common word that it may be a variant of.

    Two words are near if one inserted, deleted or replaced letter makes one the other. Returns `word`; `form`, its
    near word with the largest n (the first of equal ones), if that is at least `ratio` times its own, else null;
    `root`, reached by following forms to the last; `n`; `n_near`, how many words are near; and `form_n`.
    Words may hold letters up to U+00FF, and be of any length. An empty table gives an empty one.

    Frequency-vector trie: a word's path is the number of its letters in each of GROUPS groups of letters. One edit
    adds at most one letter to one group and takes at most one from another, so a depth-first search that may
    spend one surplus and one deficit meets all near words, and the words at its leaves are verified. The top of the
    trie is the key by which words are dealt to tasks; each word asks in the few tops that its budget reaches.
    """
    spark = words.sparkSession
    words, words_folder = store_table(words.select("word", "n"))
    rows = words.mapInArrow(dealt, "word string, n long, key long, asks int")
    pairs = rows.repartition("key").sortWithinPartitions("key", "asks").mapInArrow(searched, "word string, near string, near_n long")
    best = pairs.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    enough = -F.col("best.less") >= F.col("n") * ratio
    variants, folder = store_table(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, F.col("best.near")).alias("form"), F.when(enough, -F.col("best.less")).alias("form_n"),
    ))
    # Each round doubles the steps taken, and n grows with every step, so a few rounds reach the last form.
    folders = [words_folder, folder]
    roots = variants.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.toDF("via", "end")
        roots, folder = store_table(roots.join(further, F.col("root") == F.col("via"), "left").select(
            "word", F.coalesce("end", "root").alias("root"), F.col("end").isNotNull().alias("moved")
        ))
        folders.append(folder)
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    out = materialize(variants.join(roots.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    ))
    for folder in folders:
        drop_table(spark, folder)
    return out


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Spelling groups of the words of at least 6 letters that occur 5 times or more in the documents."""
    return spelling_groups(word_counts(docs))
