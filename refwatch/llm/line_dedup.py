"""Removal of lines that several documents share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refwatch.llm.texts import add_columns, documents, result, with_ids

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def without_lines(text: bytes, dropped: list[int] | None) -> tuple[int, int, str]:
    lines, gone = text.split(b"\n"), set(dropped or ())
    kept = b"\n".join([line for at, line in enumerate(lines) if at not in gone])
    return len(lines), len(gone), kept.decode("utf-8", "replace")


def drop_shared_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """Documents without the lines that at least `min_docs` documents hold.

    Lines are compared without blanks at their ends and with A-Z in lower case; those of under `min_chars`
    characters stay. A shared line stays in the document with the smallest id. Returns `doc_id`, `n_lines`
    (before dropping), `n_dropped`, the remaining `text` and the other columns of `docs`.

    A null or empty text is one empty line. Rows that repeat a doc_id count as one document, and a line
    shared with a smaller id goes from each of them; a null id sorts after all others.

    Only 16-byte line hashes are grouped. They are counted with map-side combining, so a line in a third of
    the documents does not gather in one task, and skewed joins can be split.
    """
    texts = with_ids(docs)
    line = F.btrim(F.translate(F.col("line"), UPPER, LOWER), F.lit(BLANKS))
    lines = (
        texts.select("id", F.crc32("text").alias("twin"), F.posexplode(F.split(F.col("text").cast("string"), "\n", -1)).alias("at", "line"))
        .select("id", "twin", "at", line.alias("line"))
        .where(F.char_length("line") >= min_chars)
        .select("id", "twin", "at", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"))
    )
    shared = (
        lines.groupBy("h1", "h2")
        .agg(F.count_distinct("id").alias("docs"), F.min("id").alias("first_id"))
        .where(F.col("docs") >= min_docs)
        .drop("docs")
    )
    dropped = (
        lines.join(shared, ["h1", "h2"])
        .where(F.col("id") > F.col("first_id"))
        .groupBy("id", "twin")
        .agg(F.collect_list("at").alias("dropped"))
    )
    rows = with_ids(docs, carry=True).withColumn("twin", F.crc32("text")).join(dropped, ["id", "twin"], "left")
    out = add_columns(rows, without_lines, ["text", "dropped"], "n_lines long, n_dropped long, text string")
    return result(out, "n_lines", "n_dropped", "text")


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines, dropped lines and a digest of the text that is left."""
    return drop_shared_lines(documents(spark, folder)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
