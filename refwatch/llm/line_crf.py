"""Text quality from a conditional random field over the lines of a document."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refwatch.llm.texts import add_columns, documents, result, with_ids

LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
CAPITALS, DIGITS = LETTERS[:26], b"0123456789"
#: Marks of plain sentences; other ASCII signs count as symbols.
MARKS = b".,;:?'\"()-"
SIGNS = bytes(c for c in range(33, 127) if c not in LETTERS + DIGITS + MARKS)
#: Statistics of one line, and the features made from them: a constant, the line's own, the line before and after.
LINE_STATISTICS = 9
FEATURES = 1 + 3 * LINE_STATISTICS
#: Lines of a training sequence; longer documents are cut into several.
TRAINING_LINES = 64


def share(line: bytes, signs: bytes) -> float:
    return 1 - len(line.translate(None, signs)) / len(line)


def line_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The features of each line and its length in bytes."""
    lines, seen, rows = text.split(b"\n"), set(), []
    for line in lines:
        words = line.split()
        if not words:
            rows.append((1.0,) + (0.0,) * (LINE_STATISTICS - 1))
            continue
        n = len(words)
        rows.append((
            0.0, min(n, 50) / 50, min(len(line) / n, 20) / 10, share(line, SIGNS), share(line, CAPITALS), share(line, DIGITS),
            1 - len(set(words)) / n, sum(map(bytes.__eq__, words, words[1:])) / n, float(n > 3 and line in seen),
        ))
        seen.add(line)
    own = np.array(rows)
    around = np.zeros((len(own) + 2, LINE_STATISTICS))
    around[1:-1] = own
    return np.hstack([np.ones((len(own), 1)), own, around[:-2], around[2:]]), np.array([len(line) + 1 for line in lines])


@dataclass
class LineModel:
    """Weights of the features for a good line, and of two lines in a row being alike."""

    weights: np.ndarray
    coupling: float

    def marginals(self, features: np.ndarray) -> np.ndarray:
        """The chance that each line is good, given all lines: forward and backward messages as odds."""
        odds = np.exp(np.clip(features @ self.weights, -30, 30)).tolist()
        pull = float(np.exp(self.coupling))
        passed = lambda x: (1 + pull * x) / (pull + x)
        forward, backward, at = [1.0], [1.0], 1.0
        for x in odds[:-1]:
            at = passed(at * x)
            forward.append(at)
        at = 1.0
        for x in odds[:0:-1]:
            at = passed(at * x)
            backward.append(at)
        total = np.array(odds) * forward * np.array(backward[::-1])
        return total / (1 + total)

    def score(self, text: bytes) -> float:
        """The share of the text that lies in good lines."""
        features, lengths = line_features(text)
        return float(np.clip(self.marginals(features) @ lengths / lengths.sum(), 0, 1))


def fit(sequences: list[np.ndarray], labels: np.ndarray, rounds: int = 300, decay: float = 1e-3) -> LineModel:
    """Maximum likelihood by gradient steps (Adam); all lines of a sequence carry its label."""
    longest = max(map(len, sequences))
    x = np.zeros((len(sequences), longest, FEATURES))
    real = np.zeros((len(sequences), longest), bool)
    for row, own in enumerate(sequences):
        x[row, : len(own)], real[row, : len(own)] = own, True
    both = real[:, 1:]
    balance = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
    theta, mean, square = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    count = real.sum()
    for turn in range(1, rounds + 1):
        scores, pull = np.clip(x @ theta[:-1], -30, 30) * real, theta[-1]
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        passed = lambda s: np.logaddexp(0, pull + s) - np.logaddexp(pull, s)
        for at in range(1, longest):
            forward[:, at] = passed(forward[:, at - 1] + scores[:, at - 1])
            back = longest - 1 - at
            backward[:, back] = np.where(real[:, back + 1], passed(backward[:, back + 1] + scores[:, back + 1]), 0)
        good = 1 / (1 + np.exp(-np.clip(forward + scores + backward, -60, 60)))
        left, right = (forward + scores)[:, :-1], (scores + backward)[:, 1:]
        same, other = pull + np.logaddexp(0, left + right), np.logaddexp(left, right)
        alike = 1 / (1 + np.exp(np.clip(other - same, -60, 60)))
        error = (labels[:, None] - good) * real * balance[:, None]
        slope = np.append(np.einsum("st,stf->f", error, x), ((1 - alike) * both * balance[:, None]).sum()) / count - decay * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta = theta + 0.1 * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    return LineModel(theta[:-1], float(theta[-1]))


def is_held_out(doc_id: Column) -> Column:
    """A fifth of all ids, and missing ones, never serve for training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def train(docs: DataFrame, labels: DataFrame, most: int = 4000) -> LineModel:
    """A model of `labels` (`doc_id`, `quality` 0 or 1) from at most `most` labelled documents.

    The labels with the smallest hashes of their id are taken, so the sample is the same each time; held-out
    ids are never among them. The driver receives the features of those documents. Without documents of both
    labels every line is as likely good as bad.
    """
    usable = labels.where(~is_held_out(F.col("doc_id")) & F.col("quality").isin(0, 1))
    sample = usable.select(F.col("doc_id").alias("labelled"), "quality").orderBy(F.xxhash64("labelled"), "quality").limit(most)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("labelled"))

    def features(text: bytes):
        return (line_features(text)[0].astype(np.float32).tobytes(),)

    own = add_columns(with_ids(texts, carry=True).withColumnRenamed("own quality", "quality"), features, ["text"], "features binary")
    rows = own.select("quality", "features").orderBy(F.xxhash64("features"), "quality").toArrow().to_pylist()
    sequences, targets = [], []
    for row in rows:
        lines = np.frombuffer(row["features"], np.float32).reshape(-1, FEATURES)
        for start in range(0, len(lines), TRAINING_LINES):
            sequences.append(lines[start : start + TRAINING_LINES])
            targets.append(row["quality"])
    if len(set(targets)) < 2:
        return LineModel(np.zeros(FEATURES), 0.0)
    return fit(sequences, np.array(targets, float))


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """The documents with `score`, from 0 to 1: the length-weighted chance of their lines being good.

    Null and empty texts are one empty line; repeated rows get equal scores.
    """
    def scored(text: bytes):
        return model.score(text), text.decode("utf-8", "replace")

    return result(add_columns(with_ids(docs, carry=True), scored, ["text"], "score double, text string"), "score", "text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: quality score, prediction, and whether its id is held out from training."""
    docs = documents(spark, folder)
    scores = score_quality(docs, train(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return scores.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
