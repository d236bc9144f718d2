"""The line model against enumeration, and its accuracy on documents it hasn't seen."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from refwatch.llm.line_crf import FEATURES, LineModel, is_held_out, score_quality, train


def test_marginals_equal_enumeration():
    draw = np.random.default_rng(3)
    for length in (1, 2, 5):
        model, features = LineModel(draw.normal(size=FEATURES), 0.8), draw.normal(size=(length, FEATURES)) / 3
        chances, total = np.zeros(length), 0.0
        for states in itertools.product((0, 1), repeat=length):
            alike = sum(a == b for a, b in zip(states, states[1:]))
            weight = np.exp(np.dot(states, features @ model.weights) + alike * model.coupling)
            chances, total = chances + weight * np.array(states), total + weight
        assert np.allclose(model.marginals(features), chances / total)


def test_held_out_accuracy(spark):
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 8)))

    def text(quality):  # poor texts are made up of symbols and repeated words
        lines = [[word() for _ in range(draw.randint(3, 20))] for _ in range(draw.randint(1, 9))]
        return "\n".join(" ".join(line) if quality else " ".join(f"{line[0]} {w}##" for w in line) for line in lines)

    quality = {k: int(draw.random() < 0.7) for k in range(600)}
    rows = [(k, text(q)) for k, q in quality.items()] + [(None, "a b"), (900, None), (901, ""), (902, "x " * 100_000), (7, None)]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([*quality.items(), (900, 1), (901, None), (None, 0), (3, quality[3])], "doc_id long, quality int")
    scores = score_quality(docs, train(docs, labels)).withColumn("held_out", is_held_out(F.col("doc_id"))).collect()
    assert len(scores) == len(rows) and all(0 <= r["score"] <= 1 for r in scores)
    unseen = [r for r in scores if r["held_out"] and r["doc_id"] in quality]
    assert len(unseen) > 60
    assert sum((r["score"] >= 0.3) == quality[r["doc_id"]] for r in unseen) >= 0.95 * len(unseen)


def test_without_labels_scores_are_even(spark):
    docs, labels = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, quality int")
    assert [r["score"] for r in score_quality(docs, train(docs, labels)).collect()] == [0.5]
    assert score_quality(docs.limit(0), train(docs.limit(0), labels)).count() == 0
