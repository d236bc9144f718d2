"""Search for benchmark passages in training documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refwatch.llm.texts import LOWER, add_columns, documents, flat_map, result, winnow, with_ids, word_hashes
from refwatch.session import materialize

#: Keeps letters, digits and everything beyond ASCII; A-Z become lower case, all else separates words.
PLAIN = bytes(LOWER[c] if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def plain_words(text: bytes) -> list[bytes]:
    return text.translate(PLAIN).split()


def window_size(words: int, span: int) -> int:
    """Items shorter than a window are one window of their own length."""
    return min(words, span)


def fingerprints(spans: list[int]):
    """The seeds of a text for each window size, with their positions."""

    def of(*row):
        *keys, text = row
        hashes = word_hashes(plain_words(text))
        for span in spans:
            small, seeds = winnow(hashes, span)
            at = np.unique(seeds)
            if len(at):
                yield *keys, (small[at] + np.uint64(span)).view(np.int64), at

    return of


def item_fingerprints(span: int):
    def of(item_id: str, text: bytes):
        words = len(plain_words(text))
        if words:
            for _, _, seeds, at in fingerprints([window_size(words, span)])(item_id, text, text):
                yield item_id, text, window_size(words, span), seeds, at

    return of


def shared_runs(words: np.ndarray, item: np.ndarray, shift: int, span: int) -> list[tuple[int, int]]:
    """Extends a hit both ways: runs of at least `span` equal words with the item's start laid at `shift`."""
    low, high = max(0, shift), min(len(words), shift + len(item))
    equal = words[low:high] == item[low - shift : high - shift]
    turns = (np.flatnonzero(np.diff(np.r_[False, equal, False])) + low).tolist()
    return [(a, b) for a, b in zip(turns[::2], turns[1::2]) if b - a >= span]


def as_array(words: list[bytes]) -> np.ndarray:
    out = np.empty(len(words), dtype=object)
    out[:] = words
    return out


def judge(span: int):
    def hits_of(text: bytes, hits: list[dict] | None):
        words = plain_words(text)
        hit, items = np.zeros(len(words), bool), set()
        if hits:
            own = as_array(words)
            for h in hits:
                item = as_array(plain_words(h["item"]))
                for a, b in shared_runs(own, item, h["shift"], window_size(len(item), span)):
                    hit[a:b] = True
                    items |= {h["item_id"]} - {None}
        return len(words), int(hit.sum()), sorted(items)

    return hits_of


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, span: int = 13, share: int = 20) -> DataFrame:
    """How much of each document repeats passages of `benchmark` (`item_id`, `text`).

    A word is hit if it lies in `span` consecutive words that an item holds too; an item of fewer words counts
    as a whole. Returns `doc_id`, `n_words`, `n_hit`, `items` (ids of the items found, as sorted strings),
    `contaminated` (some word is hit, and at least one in `share`) and
    the other columns of `docs`.

    Null or wordless texts of either table match nothing. Repeated documents are judged one by one, repeated
    items count once, and items with a null id mark words but aren't listed.

    Winnowing: every window keeps its least gram, so a document and an item that share a window share that
    gram. Hits are extended both ways on the words themselves. Spark broadcasts the benchmark's fingerprints
    while they are small and shuffles both sides otherwise; a stored table tells it their size.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("item"))
    seeds = materialize(flat_map(items, item_fingerprints(span), "item_id string, item binary, span int, seed array<long>, at array<int>"))
    spans = sorted(row["span"] for row in seeds.select("span").distinct().collect())  # `span` values at most
    wanted = seeds.select("item_id", "item", F.explode(F.arrays_zip("seed", "at")).alias("s")).select("item_id", "item", "s.seed", F.col("s.at").alias("item_at"))
    texts = with_ids(docs)
    marks = (
        flat_map(texts.select("id", F.crc32("text").alias("twin"), "text"), fingerprints(spans), "id long, twin long, seed array<long>, at array<int>")
        .select("id", "twin", F.explode(F.arrays_zip("seed", "at")).alias("s"))
        .select("id", "twin", "s.*")
    )
    hits = (
        marks.join(wanted, "seed")
        .groupBy("id", "twin")
        .agg(F.collect_set(F.struct("item_id", "item", (F.col("at") - F.col("item_at")).alias("shift"))).alias("hits"))
    )
    rows = with_ids(docs, carry=True).withColumn("twin", F.crc32("text")).join(hits, ["id", "twin"], "left")
    out = add_columns(rows, judge(span), ["text", "hits"], "n_words long, n_hit long, items array<string>")
    found = (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words"))
    texts_back = out.withColumns({"text": F.col("text").cast("string"), "contaminated": found})
    return result(texts_back, "n_words", "n_hit", "items", "contaminated", "text")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words hit, the benchmark items found and whether it is contaminated."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return benchmark_overlap(documents(spark, folder), benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated",
    )
