"""Finds phrases whose words occur together more often than apart would explain."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refwatch.llm.texts import documents, word_hashes
from refwatch.session import drop_table, materialize, store_table

#: A language is mined in at least so many shards, and a shard holds about so many bytes of text at most.
SHARDS, SHARD_BYTES = 32, 40_000_000
#: Tasks know the sizes of so many languages, the largest ones; phrases of others are counted without a local support.
KNOWN_SIZES = 1000
#: Size of the filter that tells a task which phrases to count: 8 MB, whatever the number of phrases.
FILTER_BITS = 1 << 26
#: Rows of a language are ranked in so many parts first.
PARTS = 64

#: A-Z in lower case, tabs as blanks, and the characters that end a piece as a byte that no text holds.
BREAK = b"\xff"
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + BREAK * 10)
FACTOR, SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(29)


class Numbers(dict):
    """Numbers words in the order in which they are asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class Shard:
    """Consecutive texts of one language, as numbers of words; 0 lies between two pieces."""

    def __init__(self, lang: str, size: int = 0, parts: list | None = None, numbers: Numbers | None = None):
        self.lang, self.size, self.parts, self.numbers = lang, size, parts or [], numbers or Numbers({BREAK: 0})
        self.cut = None

    def add(self, text: bytes) -> None:
        words = text.translate(PLAIN).replace(BREAK, b" \xff ").split()
        self.parts.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
        self.parts.append(np.zeros(1, np.int32))
        self.size += len(text)

    def full_part(self, full: float) -> Shard | None:
        """Splits off the first texts, of the size `full`, once half as much has come after them.

        So a task ends with no small rest, in which single occurrences would pass for frequent ones.
        """
        if self.cut is None and self.size >= full:
            self.cut = len(self.parts), self.size
        if self.size < 1.5 * full or self.cut[0] == len(self.parts):
            return None
        count, size = self.cut
        part = Shard(self.lang, size, self.parts[:count], self.numbers)
        self.parts, self.size, self.cut = self.parts[count:], self.size - size, None
        return part

    def phrases(self, longest: int, keep: Callable) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
        """For each length: hashes of the phrases that `keep` (hashes, counts) chooses, their counts, and their words' numbers.

        A phrase can only be chosen if the two phrases one word shorter within it are.
        """
        words = np.concatenate(self.parts)
        hashes = word_hashes([self.lang.encode() + b" " + word for word in self.numbers])
        at, mixed = np.flatnonzero(words), None
        for length in range(1, longest + 1):
            last = hashes[words[at + length - 1]]
            mixed = last if mixed is None else (mixed ^ last) * FACTOR
            mixed ^= mixed >> SHIFT
            group, found = pd.factorize(mixed)
            counts = np.bincount(group, minlength=len(found))
            chosen = keep(found, counts)
            first = np.empty(len(found), np.int64)
            first[group[::-1]] = at[::-1]
            yield found[chosen], counts[chosen], [words[first[chosen] + k] for k in range(length)]
            alive = chosen[group]
            at, mixed = at[alive], mixed[alive]
            on = np.flatnonzero(np.diff(at) == 1)  # the next position begins a chosen phrase too
            at, mixed = at[on], mixed[on]
            if not len(at):
                return


def shards(batches: Iterator[pa.RecordBatch], sizes: dict[str, int], shard_bytes: int) -> Iterator[Shard]:
    """The texts of one task as shards."""
    opened = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            if lang not in opened:
                opened[lang] = Shard(lang)
            opened[lang].add(text.as_py())
            full = opened[lang].full_part(sizes[lang] / SHARDS) if sizes.get(lang) else None
            if full:
                yield full
            elif sum(shard.size for shard in opened.values()) >= shard_bytes:
                yield from opened.values()
                opened = {}
    yield from opened.values()


def locally_frequent(sizes: dict[str, int], min_count: int, longest: int, shard_bytes: int):
    """Hashes of the phrases that reach their share of `min_count` in some shard, and by how much: `over`.

    One occurrence less than that share may be in each shard that doesn't report a phrase, so `over` is what a shard
    holds beyond it. A row without a phrase says how many occurrences a shard may hold unreported. In languages
    of many shards, or whose size isn't in `sizes`, that is none: each shard reports all of its phrases.
    """

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = {lang: at for at, lang in enumerate(sizes)}
        for shard in shards(batches, sizes, shard_bytes):
            least = max(1, -(-min_count * shard.size // sizes[shard.lang])) if sizes.get(shard.lang) else 1
            row = lambda phrases, over: pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(over), numbers.get(shard.lang, -1), np.int32)), phrases, pa.array(over, pa.int64())], ["lang", "phrase", "over"]
            )
            yield row(pa.nulls(1, pa.int64()), np.array([least - 1]))
            for found, counts, _ in shard.phrases(longest, lambda _, counts: counts >= least):
                yield row(pa.array(found.view(np.int64)), counts - (least - 1))

    return mine


def candidates(local: DataFrame, min_count: int) -> DataFrame:
    """Phrases that may occur `min_count` times: what shards report, and what may be unreported in all of them."""
    unreported = {row["lang"]: row["over"] for row in local.where("phrase is null").collect()}  # KNOWN_SIZES + 1 rows at most
    found = local.where("phrase is not null")
    if unreported:
        found = found.where(F.col("over") + F.create_map(*[F.lit(x) for pair in unreported.items() for x in pair])[F.col("lang")] >= min_count)
    return found


def phrase_filter(phrases: DataFrame) -> np.ndarray:
    """A bit for each hash value modulo FILTER_BITS that some phrase has."""
    cell = F.pmod("phrase", F.lit(FILTER_BITS)) + 1
    maps = phrases.select(cell.alias("cell")).groupBy(F.bitmap_bucket_number("cell").alias("at")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits")
    ).toArrow()
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for at, part in zip(maps["at"].to_pylist(), maps["bits"].to_pylist()):
        bits[(at - 1) * len(part) : at * len(part)] = np.frombuffer(part, np.uint8)
    return bits


def exact_counts(bits: np.ndarray, sizes: dict[str, int], longest: int, shard_bytes: int):
    """How often each shard holds each phrase of the filter, and its number of words under an empty phrase."""

    def in_filter(found: np.ndarray, _) -> np.ndarray:
        cell = (found & np.uint64(FILTER_BITS - 1)).astype(np.int64)
        return (bits[cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, sizes, shard_bytes):
            row = lambda phrases, counts: pa.RecordBatch.from_arrays(
                [pa.array([shard.lang] * len(counts), pa.string()), phrases, pa.array(counts, pa.int64())], ["lang", "phrase", "a"]
            )
            yield row(pa.array([""]), [sum(int(np.count_nonzero(part)) for part in shard.parts)])
            words = pa.array([word.decode("utf-8", "replace") for word in shard.numbers])
            for _, counts, numbers in shard.phrases(longest, in_filter):
                yield row(pc.binary_join_element_wise(*(words.take(pa.array(n)) for n in numbers), " "), counts)

    return count


def phrase_counts(docs: DataFrame, min_count: int = 100, longest: int = 5, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """`lang`, `phrase` and its number of occurrences `a`, for phrases of up to `longest` words that occur at least
    `min_count` times in a language; under an empty phrase, the number of words of the language."""
    texts = docs.select(F.coalesce(docs["lang"].cast("string"), F.lit("und")).alias("lang"), F.coalesce(docs["text"].cast("binary"), F.lit(b"")).alias("text"))
    largest = texts.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("size")).orderBy(F.col("size").desc(), "lang").limit(KNOWN_SIZES)
    sizes = {row["lang"]: row["size"] for row in largest.collect()}
    local = texts.mapInArrow(locally_frequent(sizes, min_count, longest, shard_bytes), "lang int, phrase long, over long")
    local, folder = store_table(local.groupBy("lang", "phrase").agg(F.sum("over").alias("over")))
    bits = phrase_filter(candidates(local, min_count))
    drop_table(docs.sparkSession, folder)
    counted = texts.mapInArrow(exact_counts(bits, sizes, longest, shard_bytes), "lang string, phrase string, a long")
    return counted.groupBy("lang", "phrase").agg(F.sum("a").alias("a")).where((F.col("a") >= min_count) | (F.col("phrase") == ""))


def scored(counts: DataFrame) -> DataFrame:
    """Phrases of two words or more with the cut that explains them best: the one of the lowest score."""
    cuts = counts.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1).select(
        "lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")
    ).select("lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("first"),
             F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("rest"))
    part = lambda phrase, count: counts.select("lang", F.col("phrase").alias(phrase), F.col("a").alias(count))
    sizes = counts.where("phrase = ''").select("lang", F.col("a").alias("n"))
    whole = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(sizes, "lang")
    score = F.expr("(cast(1000 as decimal(38,0)) * a * n) div (cast(l as decimal(38,0)) * r)")
    best = F.min(F.struct(score.alias("score"), "k", "l", "r", "n")).alias("best")
    return whole.groupBy("lang", "phrase", "a").agg(best).select("lang", "phrase", "a", "best.l", "best.r", "best.n", "best.score")


def within_longer(counts: DataFrame, longest: int) -> DataFrame:
    """For each phrase inside a longer one, how often the most frequent longer one occurs."""
    words = counts.withColumn("words", F.split("phrase", " "))
    spans = F.array(*[F.struct(F.lit(at).alias("at"), F.lit(size).alias("size")) for at, size in product(range(1, longest), range(2, longest)) if at + size <= longest + 1])
    inner = words.select("lang", "a", "words", F.explode(spans).alias("span")).where("span.size < size(words) and span.at + span.size <= size(words) + 1")
    inner = inner.select("lang", F.array_join(F.slice("words", F.col("span.at"), F.col("span.size")), " ").alias("phrase"), "a")
    return inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))


def collocations(docs: DataFrame, min_count: int = 100, longest: int = 5, covered: int = 100, top: int = 2000, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The `top` phrases of each language by how much more often their parts occur together than apart.

    Texts (`text`, in `lang`) are taken with A-Z in lower case, cut into pieces at `.,;:!?` and line ends, and pieces
    into words at blanks and tabs. Phrases of two to `longest` words with `a` >= `min_count` occurrences are scored by
    1000 * a * n / (l * r), where l and r count the two parts of the phrase at its lowest-scoring cut and n all words.
    A phrase goes if some longer one around it has at least `covered` percent of its occurrences.
    Returns `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n`, `score`; ties go to the larger a, then the first phrase.
    A null text is empty, a null language is `und`, repeated rows count each, and other columns are not used.

    Partitioned mining: a phrase with `min_count` occurrences reaches its proportional share of them in at least one
    shard. Each shard is mined completely at that lower support; phrases found anywhere that can still reach
    `min_count` are then counted exactly in all of them. Tasks learn which ones those are from a bit filter of a fixed size; a phrase that passes it by
    chance is counted as well and falls out by its count.
    """
    spark = docs.sparkSession
    counts, folder = store_table(phrase_counts(docs, min_count, longest, shard_bytes))
    rest = scored(counts).join(within_longer(counts, longest), ["lang", "phrase"], "left").where(
        F.coalesce(F.col("longer") * 100 < F.col("a") * covered, F.lit(True))
    ).withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    for keys in (["lang", "part"], ["lang"]):  # no task ranks a whole language
        rest = rest.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    out = materialize(rest.select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
    drop_table(spark, folder)
    return out


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of each language in the documents."""
    return collocations(documents(spark, folder))
