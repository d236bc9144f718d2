"""Quality rules and robust outliers among text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refwatch.llm.texts import add_columns, documents, grams, result, with_ids, word_hashes
from refwatch.session import store_table

#: Bytes that count as symbols.
SYMBOLS = b"#*$%&|<>"
#: The transformed statistics that are compared, each with the least standard deviation that counts. Most texts
#: have no repeats or symbols at all; without these floors any that have one would be outliers.
STATISTICS = {
    "word_length": 0.1,
    "long_words": 0.05,
    "symbol_share": 0.05,
    "dup_line_share": 0.15,
    "repeat_share": 0.15,
    "capital_share": 0.05,
    "distinct_share": 0.05,
}
SIZE = len(STATISTICS)
#: Share of a group's documents that its estimates rest on, and the factor by which the covariance of such a
#: central part of normal data falls short of the whole.
CENTRAL, CONSISTENCY = 0.5, 1.7
#: Squared distance beyond which about one in 100,000 normal vectors lies.
CUTOFF = 36.0
#: A source's own estimates weigh n / (n + OWN_DOCS) for its n documents of a language, those of the whole language the rest.
OWN_DOCS = 200
ESTIMATES = "center array<double>, precision array<double>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def statistics(text: bytes):
    """Counts of one text, and its transformed statistics for comparison with others."""
    words = text.split()
    n = len(words)
    joined = b"".join(words)
    codes = np.frombuffer(joined, np.uint8)
    chars = int(np.count_nonzero((codes & 0xC0) != 0x80))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated_lines = len(lines) - len(set(lines))
    hashes = word_hashes(words)
    windows = grams(hashes, 8)
    repeats = 0
    if len(windows):
        _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
        often = np.flatnonzero(counts[which] > 1)
        edges = np.bincount(often, minlength=n + 1) - np.bincount(often + 8, minlength=n + 1)
        repeats = int(np.count_nonzero(np.cumsum(edges)[:n] > 0))
    if not n:
        return n, chars, symbols, repeated_lines, repeats, [0.0] * SIZE
    lengths = np.fromiter(map(len, words), np.int64, n)
    sample = float(len(np.unique(hashes))) / n
    expected = min(1.0, 3 * n**-0.25)  # the share of distinct words falls with length
    values = [
        float(np.log(chars / n)), float(np.mean(lengths > 20) ** 0.5), (symbols / chars) ** 0.5, repeated_lines / max(1, len(lines)),
        repeats / n, float(np.count_nonzero((codes >= 65) & (codes <= 90)) / chars) ** 0.5, float(np.log(sample / expected)) / 4,
    ]
    return n, chars, symbols, repeated_lines, repeats, values


def distances(values: pa.Array, center: pa.Array, precision: pa.Array) -> pa.Array:
    """Squared Mahalanobis distances; null for rows without a center."""
    known = center.is_valid()

    def numbers(lists: pa.Array, *shape: int) -> np.ndarray:
        return lists.filter(known).flatten().to_numpy(zero_copy_only=False).reshape(-1, *shape)

    off, found = numbers(values, SIZE) - numbers(center, SIZE), np.zeros(len(values))
    has = known.to_numpy(zero_copy_only=False)
    found[has] = np.einsum("ni,nij,nj->n", off, numbers(precision, SIZE, SIZE), off)
    return pa.array(found, mask=~has)


def with_distance(frame: DataFrame) -> DataFrame:
    return frame.withColumn("distance", F.arrow_udf(distances, "double").asNondeterministic()("values", "center", "precision"))


def estimate(means: list[float], products: list[float]) -> tuple[list[float], list[float]]:
    """Center and inverse covariance from the means of values and of the products of any two, each pair once."""
    center = np.array(means)
    square = np.zeros((SIZE, SIZE))
    square[np.triu_indices(SIZE)] = products
    covariance = (square + np.triu(square, 1).T - np.outer(center, center)) * CONSISTENCY
    return means, np.linalg.inv(covariance + np.diag(np.square(list(STATISTICS.values())))).ravel().tolist()


def spread(quartiles: list[list[float]]) -> tuple[list[float], list[float]]:
    """A first center and inverse covariance from the quartiles of each statistic."""
    low, middle, high = np.transpose(quartiles)
    variance = np.square((high - low) / 1.349) + np.square(list(STATISTICS.values()))
    return middle.tolist(), np.diag(1 / variance).ravel().tolist()


def central_moments(vectors: DataFrame, steps: int) -> DataFrame:
    """Means `m` of the values and `p` of their products in each `part`, over the CENTRAL share that lies closest together.

    Starts from quartiles; each step keeps the closest vectors and estimates anew from them, which never
    raises the covariance determinant.
    """
    quartiles = F.array(*[F.percentile_approx(F.col("values")[i], [0.25, 0.5, 0.75], 1000) for i in range(SIZE)])
    found, _ = store_table(add_columns(vectors.groupBy("part").agg(quartiles.alias("q")), spread, ["q"], ESTIMATES).drop("q"))
    means = F.array(*[F.avg(F.col("values")[i]) for i in range(SIZE)])
    products = F.array(*[F.avg(F.col("values")[i] * F.col("values")[j]) for i in range(SIZE) for j in range(i, SIZE)])
    for step in range(steps):
        if step:
            found = add_columns(moments, estimate, ["m", "p"], ESTIMATES)
        near = with_distance(vectors.join(found, "part")).select("part", "values", "distance")
        limits, _ = store_table(near.groupBy("part").agg(F.percentile_approx("distance", CENTRAL, 1000).alias("limit")))
        moments, _ = store_table(near.join(limits, "part").where("distance <= limit").groupBy("part").agg(means.alias("m"), products.alias("p")))
    return moments


def source_estimates(vectors: DataFrame, steps: int) -> DataFrame:
    """`center` and `precision` for each `in_lang` and `in_source`, the source's own blended with those of its language."""
    own, whole = F.to_json(F.struct("in_lang", "in_source")), F.to_json(F.struct("in_lang"))
    groups, _ = store_table(vectors.groupBy("in_lang", "in_source").count().select("*", own.alias("own"), whole.alias("whole")))
    parts = groups.select("in_lang", "in_source", F.explode(F.array("own", "whole")).alias("part"))
    moments = central_moments(vectors.join(parts, ["in_lang", "in_source"]).select("part", "values"), steps)
    both = groups.join(moments.toDF("own", "own_m", "own_p"), "own").join(moments.toDF("whole", "whole_m", "whole_p"), "whole")
    share = F.col("count") / (F.col("count") + OWN_DOCS)
    blend = lambda name: F.zip_with(f"own_{name}", f"whole_{name}", lambda x, y: share * x + (1 - share) * y).alias(name)
    return add_columns(both.select("in_lang", "in_source", blend("m"), blend("p")), estimate, ["m", "p"], ESTIMATES).drop("m", "p")


def judge_quality(docs: DataFrame, min_words: int = 20, max_repeats: int = 30, steps: int = 4, with_text: bool = True) -> DataFrame:
    """The documents with counts of their text, `base_failed`, the squared `distance` from similar texts and `kept`.

    `base_failed`: fewer than `min_words` words, or over `max_repeats` % of them in repeated 8-word windows.
    The others are compared with documents of their language and source: estimates of the minimum covariance
    determinant describe the central part of each group, and texts whose statistics lie beyond CUTOFF from it
    are not `kept`. The fewer documents a source has, the more the estimates for its whole language count.

    Null texts have no words and fail. A null language or source is a value of its own. Repeated rows are
    judged each on its own.

    All documents enter the estimates. Groups meet only as sums and quantile sketches, combined before they
    are shuffled, and the small table of estimates is joined to the documents, so texts stay where they are.
    Each text is read once: the documents are stored beside the checkpoints together with their statistics,
    without the text where `with_text` is false.
    """
    counts = ", ".join(f"{c} long" for c in COUNTS)
    place = [F.coalesce(docs[c].cast("string"), F.lit("")).alias(f"in_{c}") for c in ("lang", "source")]
    own = with_ids(docs.select("*", *place), carry=True).withColumnsRenamed({"own in_lang": "in_lang", "own in_source": "in_source"})
    counted = add_columns(own, statistics, ["text"], counts + ", values array<double>")
    counted, _ = store_table(counted if with_text else counted.drop("text"))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeats)

    vectors = counted.where(~failed).select("in_lang", "in_source", "values")
    estimates, _ = store_table(source_estimates(vectors, steps))

    judged = with_distance(counted.join(estimates, ["in_lang", "in_source"], "left")).withColumns({
        "base_failed": failed,
        "kept": ~failed & (F.col("distance") <= CUTOFF),
    })
    text = ["text"] if with_text else []
    return result(judged.withColumns({c: F.col(c).cast("string") for c in text}), *COUNTS, "base_failed", "distance", "kept", *text)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts of its text, whether the basic rules reject it, and whether it is kept."""
    docs = documents(spark, folder).select("doc_id", "text", "lang", "source")
    return judge_quality(docs, with_text=False).select("doc_id", *COUNTS, "base_failed", "kept")
