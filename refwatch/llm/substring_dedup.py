"""Removal of long passages that an earlier document already holds."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refwatch.llm.texts import documents, flat_map, grams, real_id, winnow, with_ids, word_hashes


def seed_runs(span: int):
    """For each seed of a text, the run of windows that chose it and one hash of all their words."""

    def runs(row_id: int, text: bytes):
        hashes = word_hashes(text.split())
        small, seeds = winnow(hashes, span)
        if not len(seeds):
            return
        windows = grams(hashes, span)
        first = np.flatnonzero(np.r_[True, seeds[1:] != seeds[:-1]])
        last = np.r_[first[1:], len(seeds)] - 1
        both = grams(np.column_stack([windows[first], windows[last]]).ravel(), 2)[::2]  # two windows cover the run
        seed = small[seeds[first]]
        yield row_id, zlib.crc32(text), seed.view(np.int64), (both + (last - first).astype(np.uint64)).view(np.int64), first, last

    return runs


def window_hashes(span: int):
    """The windows of the runs that need a closer look, one hash each."""

    def hashes_of(row_id: int, text: bytes, runs: list[dict]):
        own, twin = [r for r in runs if r["twin"] == zlib.crc32(text)], zlib.crc32(text)
        if own:
            windows = grams(word_hashes(text.split()), span).view(np.int64)
            at = np.concatenate([np.arange(r["first"], r["last"] + 1) for r in own])
            yield row_id, twin, np.repeat([r["seed"] for r in own], [r["last"] - r["first"] + 1 for r in own]), windows[at], at

    return hashes_of


def without_repeats(span: int):
    def kept(row_id: int, text: bytes, runs: list[dict] | None):
        words, twin = text.split(), zlib.crc32(text)
        edges = np.zeros(len(words) + 1, np.int64)
        for run in runs or ():
            if run["twin"] == twin:
                edges[run["first"]] += 1
                edges[run["last"] + span] -= 1
        gone = np.cumsum(edges)[:-1] > 0
        turns = np.flatnonzero(np.diff(np.r_[False, gone, False])).tolist()
        left = b" ".join([word for word, out in zip(words, gone.tolist()) if not out])
        spans = [{"start": a, "end": b} for a, b in zip(turns[::2], turns[1::2])]
        yield row_id, len(words), int(gone.sum()), spans, left.decode("utf-8", "replace")

    return kept


def drop_repeated_passages(docs: DataFrame, span: int = 13) -> DataFrame:
    """Documents without the words covered by a `span`-word window that a document with a smaller id holds too.

    Words are separated by ASCII blanks and compared as they are. Returns `doc_id`, `n_words`, `n_removed`,
    `spans` (the maximal repeats as word positions, end exclusive) and the remaining `text`, its words
    joined by one space. Windows are judged on the input, not on what is left of it.

    A null text has no words; texts of under `span` words stay whole. Rows that repeat a doc_id are one
    document and are not compared with each other; a null id sorts after all others.

    Seed and extend: each window picks its least gram as seed, so equal passages meet at equal seeds. A run
    of windows around a seed that an earlier document holds in full is a repeat at once. Where runs around
    one seed differ, which happens only at the ends of shared passages, the windows themselves are compared.
    """
    texts = with_ids(docs).repartition("id")
    runs = (
        flat_map(with_ids(docs), seed_runs(span), "id long, twin long, seed array<long>, run array<long>, first array<int>, last array<int>")
        .select("id", "twin", F.explode(F.arrays_zip("seed", "run", "first", "last")).alias("r"))
        .select("id", "twin", "r.*")
    )
    same_run = Window.partitionBy("seed", "run").orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same_seed = Window.partitionBy("seed")
    judged = runs.withColumn("holder", F.first("id").over(same_run)).select(
        "*",
        F.min("id").over(same_seed).alias("least"),
        F.max("id").over(same_seed).alias("most"),
        (F.min("run").over(same_seed) != F.max("run").over(same_seed)).alias("differ"),
    ).where("least < most and (holder < id or differ)")
    span_of = F.struct("twin", "first", "last")
    unsure = (
        judged.where("holder = id").groupBy("id").agg(F.collect_list(F.struct("twin", "seed", "first", "last")).alias("runs"))
    )
    windows = (
        flat_map(texts.join(unsure, "id").select("id", "text", "runs"), window_hashes(span), "id long, twin long, seed array<long>, hash array<long>, first array<int>")
        .select("id", "twin", F.explode(F.arrays_zip("seed", "hash", "first")).alias("w"))
        .select("id", "twin", "w.*")
    )
    same_window = Window.partitionBy("seed", "hash").orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    late = windows.withColumn("holder", F.first("id").over(same_window)).where("holder < id")
    repeats = (
        judged.where("holder < id").select("id", span_of.alias("run"))
        .unionByName(late.select("id", F.struct("twin", "first", F.col("first").alias("last")).alias("run")))
        .groupBy("id").agg(F.collect_list("run").alias("runs"))
    )
    out = flat_map(
        texts.join(repeats, "id", "left").select("id", "text", "runs"), without_repeats(span),
        "id long, n_words long, n_removed long, spans array<struct<start:long,end:long>>, text string",
    )
    return out.select(real_id().alias("doc_id"), "n_words", "n_removed", "spans", "text")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, removed words and a digest of the text that is left."""
    return drop_repeated_passages(documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
