"""Groups of documents whose word shingles overlap."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refwatch.llm.texts import LOWER, add_columns, documents, flat_map, grams, real_id, result, with_ids, word_hashes
from refwatch.operators.graph import connected_components
from refwatch.session import drop_table, materialize, store_table

#: A shingle is frequent if it is in so large a share of the documents.
FREQUENT = 0.002
#: Shingles that are counted at once when frequent ones are looked for.
COUNT_BLOCK = 1_000_000
#: Below this many shingles each one is a sketch cell of its own, so that no sketch is too empty to match.
SMALL_SET = 64

#: Length of the parity sketches of bits, in words of 64 bits, and the columns that hold them.
BIT_WORDS = 16
BITS = [f"bits_{i}" for i in range(BIT_WORDS)]
#: A document's preceding cells that are looked at to tell whether a pair has met before.
EARLIER = 16


def shingles(text: bytes, size: int) -> np.ndarray:
    """The distinct runs of `size` words in any case; of fewer words, the whole text as one."""
    hashes = word_hashes(text.translate(LOWER).split())
    return np.unique(grams(hashes, min(size, len(hashes)))) if len(hashes) else np.empty(0, np.uint64)


def frequent_shingles(texts: DataFrame, size: int) -> np.ndarray:
    """Shingles in at least FREQUENT of all documents, sorted.

    There are at most (mean shingles of a document) / FREQUENT of them, however many documents there are. One
    that frequent reaches the same share in some block, so each block reports only those that do there.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def report(block):
            values, counts = np.unique(np.concatenate(block), return_counts=True)
            often = counts >= max(2, FREQUENT * len(block))
            return pa.RecordBatch.from_pydict({"shingle": values[often].view(np.int64), "docs": counts[often].astype(np.int64)})

        block, held = [], 0
        for batch in batches:
            for text in batch.column("text"):
                block.append(shingles(text.as_py(), size))
                held += len(block[-1])
                if held >= COUNT_BLOCK:
                    yield report(block)
                    block, held = [], 0
        if block:
            yield report(block)

    least = FREQUENT * texts.count()
    found = texts.select("text").mapInArrow(count, "shingle long, docs long").groupBy("shingle").agg(F.sum("docs").alias("docs"))
    rows = found.where(F.col("docs") >= max(2.0, least)).select("shingle").toArrow()
    return np.sort(rows["shingle"].to_numpy().astype(np.int64).view(np.uint64))


def size_bands(count: int, percent: int) -> list[tuple[int, int]]:
    """The bands a set of `count` shingles takes part in, each with the largest possible number of differing cells.

    A band starts at a power of two and holds pairs whose smaller set lies below the next one. Sets A and B
    with a similarity of `percent` differ in at most (|A| + |B|) * (100 - percent) / (100 + percent) shingles.
    """
    start = 1 << (count.bit_length() - 1)
    differ = lambda both: both * (100 - percent) // (100 + percent)
    bands = [(start, differ(count + count * 100 // percent))]
    if start > 1 and count * percent < start * 100:  # a partner may be smaller than this band's start
        bands.append((start // 2, differ(count + start - 1)))
    return bands


def sketch_keys(size: int, percent: int, frequent: np.ndarray):
    """Cells of the parity sketches of a text that it must share with some similar text."""

    def keys_of(row_id: int, text: bytes):
        own = shingles(text, size)
        if not len(own):
            return
        rare = np.ones(len(own), np.int64)
        if len(frequent):
            rare -= frequent[np.minimum(np.searchsorted(frequent, own), len(frequent) - 1)] == own
        keys = []
        for start, differ in size_bands(len(own), percent):
            cells, counts, rares = own, np.ones(len(own), np.int64), rare
            if start >= SMALL_SET:
                cell = (own >> np.uint64(7)) & np.uint64(start - 1)
                order = np.argsort(cell, kind="stable")
                first = np.flatnonzero(np.r_[True, np.diff(cell[order]) != 0])
                cells, rares = np.bitwise_xor.reduceat(own[order], first), np.add.reduceat(rare[order], first)
                counts = np.diff(np.r_[first, len(own)])
            best = np.lexsort((cells, -counts, -rares))[: differ + 1]
            keys.append(cells[best] * np.uint64(2 * start + 1))
        yield row_id, len(own), np.concatenate(keys).view(np.int64)

    return keys_of


def verify(size: int, percent: int):
    def similar(a: int, b: int, text_a: bytes, text_b: bytes):
        if text_a != text_b:
            one, two = shingles(text_a, size), shingles(text_b, size)
            union = len(np.union1d(one, two))
            if 100 * (len(one) + len(two) - union) < percent * union:
                return
        yield a, b

    return similar


def parity_bits(size: int):
    """Each shingle flips one of 64 * BIT_WORDS bits: sets differ in at least as many shingles as their bits do."""

    def bits_of(row_id: int, text: bytes):
        flips = np.bincount((shingles(text, size) >> np.uint64(20)).astype(np.int64) % (64 * BIT_WORDS), minlength=64 * BIT_WORDS)
        yield row_id, *np.packbits(flips & 1).view(np.int64).tolist()

    return bits_of


def sizes_allow(percent: int) -> Column:
    """Whether unconnected documents x and y of one cell can be similar by the sizes of their sets."""
    return F.expr(f"x.key = y.key and x.part != y.part and least(x.n, y.n) * 100 >= greatest(x.n, y.n) * {percent}")


def bits_allow(percent: int, x: str, y: str, both: str) -> Column:
    """Whether parity bits of x and y differ in no more places than similar sets of `both` shingles together."""
    apart = " + ".join(f"bit_count({x}.{b} ^ {y}.{b})" for b in BITS)
    return F.expr(f"({apart}) * {100 + percent} <= ({both}) * {100 - percent}")


def first_copies(texts: DataFrame) -> DataFrame:
    """Each `id` with the `first` one that has the same text, for all texts with words."""
    words = F.btrim(F.col("text").cast("string"), F.lit(" \t\n\x0b\x0c\r")) != ""
    marked = materialize(texts.where(words).select("id", F.md5("text").alias("digest")))
    return materialize(marked.join(marked.groupBy("digest").agg(F.min("id").alias("first")), "digest").select("id", "first"))


def open_members(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows of the cells whose documents aren't all connected yet, with each document's connected `part` and the one
    that has `most` documents in the cell."""
    labelled = members.join(groups, members["id"] == groups["node"], "left").drop("node").withColumn(
        "part", F.coalesce("component", "id")
    ).drop("component")
    most = F.max_by("part", F.struct("count", "part")).alias("most")
    cells = labelled.groupBy("key", "part").count().groupBy("key").agg(most, F.count("*").alias("parts"))
    return labelled.join(cells.where("parts > 1").drop("parts"), "key")


def part_pairs(members: DataFrame, bits: DataFrame, percent: int) -> DataFrame:
    """Pairs `a` < `b` that may be similar: in each cell, every document outside the largest part with one inside.

    Each cell draws its own document of that part, so a document meets several of them.
    """
    drawn = F.min_by(F.struct("id", "n", "part"), F.xxhash64("key", "id")).alias("top")
    tops = members.where("part = most").groupBy("key").agg(drawn).select("key", "top.*")
    pairs = members.alias("x").join(tops.alias("y"), sizes_allow(percent)).select(
        F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"), F.expr("x.n + y.n").alias("both")
    ).distinct()
    near = pairs.join(bits.alias("s"), F.expr("a = s.id")).join(bits.alias("t"), F.expr("b = t.id"))
    return near.where(bits_allow(percent, "s", "t", "both")).select("a", "b").distinct()


def distinct_cells(members: DataFrame) -> DataFrame:
    """`members` of one cell for each set of documents, as cells with the same documents make the same pairs."""
    marks = [F.sum(F.shiftright(F.xxhash64(F.lit(seed), "id", "n"), 16)).alias(f"mark_{seed}") for seed in (1, 2)]
    sets = members.groupBy("key").agg(F.count("*").alias("c"), *marks)
    return members.join(sets.groupBy("c", "mark_1", "mark_2").agg(F.min("key").alias("key")).select("key"), "key")


def apart_pairs(members: DataFrame, bits: DataFrame, percent: int) -> DataFrame:
    """All pairs `a` < `b` of one cell that aren't connected and may be similar, few of them more than once.

    One of the two is always outside the cell's largest part, so only such documents are held against the others.
    Similar texts share many cells: a pair is left out where both have one of their last EARLIER cells in common,
    since the first cell they share brings them together anyway.
    """
    before = Window.partitionBy("id", "n").orderBy("key").rowsBetween(-EARLIER, -1)
    wide = distinct_cells(members).repartition("id").withColumn("earlier", F.collect_list("key").over(before)).join(bits, "id")
    once = F.expr("(y.part = y.most or x.id < y.id) and not arrays_overlap(x.earlier, y.earlier)")
    alike = sizes_allow(percent) & bits_allow(percent, "x", "y", "x.n + y.n") & once
    pairs = wide.where("part != most").alias("x").join(wide.alias("y"), alike)
    return pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))


def similar_groups(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """Component of each document under the links "shares at least `percent` % of the shingles of both".

    Shingles are runs of `size` words, A-Z in lower case; a text with fewer words is one shingle. Returns
    `doc_id`, `n_shingles`, `component_id` (the smallest id reached over links, or the own one) and
    the other columns of `docs`.

    Texts that are null or have no words are linked with nothing. Rows that repeat a doc_id are one node
    with the links of all of them; a null id sorts after all others and comes back as null.

    Parity sketches: each shingle is XORed into one cell of its document's sketch, so the number of cells in
    which two sketches differ is at most the number of shingles in which the sets differ. That number is
    bounded in each size band, say by d. Of any d + 1 cells one is then equal, and if all documents take
    their first d + 1 cells in the same order, similar ones meet in a cell. Cells of rare shingles come
    first, so a passage in many documents brings few of them together. Candidates are verified on the texts.

    Documents with equal texts are linked to the first of them, which alone is compared with others: at first with
    one document that shares most cells with it. Documents that share a cell and aren't connected by then meet again:
    first each one with a document of the largest connected part in each of its cells, then all that are still apart.
    A finer parity sketch, of bits, rules most of these pairs out within the join. So a large group of copies costs a
    few comparisons for each copy, not one for each pair.
    """
    spark, texts = docs.sparkSession, with_ids(docs)

    def linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
        by_id = texts.repartition("id")
        first = by_id.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
        second = by_id.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
        rows = pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b")
        return materialize(flat_map(rows, verify(size, percent), "a long, b long"))

    keys = flat_map(texts, sketch_keys(size, percent, frequent_shingles(texts, size)), "id long, n int, keys array<long>")
    in_order = Window.partitionBy("key").orderBy("id")
    met, met_folder = store_table(
        keys.select("id", "n", F.explode("keys").alias("key"))
        .select("key", "id", "n", F.first("id").over(in_order).alias("least"), F.lead("id").over(in_order).alias("next"))
        .where("least < id or least < next")
        .drop("next")
    )
    firsts = first_copies(texts)
    own = firsts.where("first = id").select("id").distinct()
    tried = materialize(
        met.where("least < id").groupBy("id", "least").count()
        .groupBy("id").agg(F.max_by("least", F.struct("count", -F.col("least"))).alias("a"))
        .join(own, "id", "left_semi")
        .select("a", F.col("id").alias("b"))
    )
    links = linked(tried, texts).unionByName(firsts.where("first < id").toDF("b", "a"))
    groups = materialize(connected_components(links, "a", "b"))

    members = materialize(open_members(met.drop("least").join(own, "id", "left_semi"), groups))
    open_texts, open_folder = store_table(texts.join(members.select("id").distinct(), "id", "left_semi"))
    drop_table(spark, met_folder)
    bits = materialize(flat_map(open_texts, parity_bits(size), ", ".join(f"{c} long" for c in ["id", *BITS])))
    more = linked(part_pairs(members, bits, percent).join(tried, ["a", "b"], "left_anti"), open_texts)
    if not more.isEmpty():
        groups = materialize(connected_components(groups.toDF("a", "b").unionByName(more), "a", "b"))
        members = materialize(open_members(members.drop("part", "most"), groups))

    more = linked(apart_pairs(members, bits, percent).distinct().join(tried, ["a", "b"], "left_anti"), open_texts)
    drop_table(spark, open_folder)
    if not more.isEmpty():
        groups = materialize(connected_components(groups.toDF("a", "b").unionByName(more), "a", "b"))

    counted = add_columns(with_ids(docs, carry=True), lambda text: (len(shingles(text, size)),), ["text"], "n_shingles long")
    counted = counted.withColumn("text", F.col("text").cast("string"))
    out = counted.join(groups, counted["id"] == groups["node"], "left").withColumn("component_id", F.coalesce("component", real_id()))
    return result(out, "n_shingles", "component_id", "text")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of shingles and the smallest id among its near duplicates."""
    return similar_groups(documents(spark, folder)).select("doc_id", "n_shingles", "component_id")
