"""The whole corpus pipeline over a few made-up documents."""

import random

import corpus_pipeline


def test_the_pipeline_keeps_clean_documents_once(spark, tmp_path):
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("abcdefghilmnoprstu") for _ in range(draw.randint(2, 8)))
    text = lambda n: "\n".join(" ".join(word() for _ in range(10)) for _ in range(n // 10))
    clean = {k: text(120) for k in range(1, 41)}
    passage = clean.pop(40)
    clean[2] = clean[2].replace("\n", " ")
    near_copy = " ".join(clean[2].split()[1:])
    rows = [(k, t) for k, t in clean.items()] + [(100, clean[1]), (101, near_copy), (102, passage), (103, "too short"), (104, None), (105, "again and again " * 200)]
    spark.createDataFrame([(k, t, "en", "web", len(t or "")) for k, t in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # All lines of the exact copy are gone, so only its end is left.
    assert {row["doc_id"] for row in packed if row["length"] > 1} == set(clean)
    assert all(row["offset"] + row["length"] <= 4096 for row in packed)
