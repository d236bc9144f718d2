"""Payments matched to referrals while both still arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refwatch.plans.clean import title_cased
from refwatch.session import materialize
from refwatch.streaming.jobs import latest_version, locations, stream_table

#: The matches are stored in so many parts by transaction id; a batch rewrites only those that it changes.
PARTS = 64
#: One row per referral and payment id, and one without a referral for each payment, which may come first.
STATE = "part int, transaction_id string, referral_id string, referral_at timestamp, paid_at timestamp"


def news_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Referrals that name a payment, and paid transactions, as rows of one stream."""
    referrals = stream_table(spark, path, "user_referrals", max_files_per_trigger).where("referral_id is not null")
    paid = title_cased("paid_transactions", stream_table(spark, path, "paid_transactions", max_files_per_trigger)).where("transaction_status = 'Paid'")
    news = referrals.select("transaction_id", "referral_id", "referral_at", F.lit(None).cast("timestamp").alias("paid_at")).unionByName(
        paid.select("transaction_id", F.lit(None).cast("string").alias("referral_id"), F.lit(None).cast("timestamp").alias("referral_at"), F.col("transaction_at").alias("paid_at"))
    )
    part = F.pmod(F.xxhash64("transaction_id"), F.lit(PARTS)).cast("int")
    return news.where("transaction_id is not null").select(part.alias("part"), "*")


def earliest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("part", "transaction_id", "referral_id").agg(F.min("referral_at").alias("referral_at"), F.min("paid_at").alias("paid_at"))


def with_payments(rows: DataFrame) -> DataFrame:
    """The rows with each referral's ``paid_at`` taken from the row of its payment."""
    payments = rows.where("referral_id is null")
    times = payments.select("part", "transaction_id", F.col("paid_at").alias("_paid_at"))
    referrals = rows.where("referral_id is not null").join(times, ["part", "transaction_id"], "left")
    return referrals.withColumn("paid_at", F.col("_paid_at")).drop("_paid_at").unionByName(payments)


def merge_into(out: str):
    """A foreachBatch function that brings the table at ``out`` up to date with a batch.

    Version N of ``{out}/current`` lists the folder of each part after batch N. A part that the batch doesn't touch
    keeps its folder. The list is written last, and a repeated batch starts from the list before it, so a stop at any
    point loses and repeats nothing. Least times don't depend on the order of arrival or on copies.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        news = materialize(earliest(batch))
        touched = {row["part"] for row in news.select("part").distinct().collect()}  # PARTS at most
        folders = part_folders(spark, out, before=batch_id)
        old = [folders[part] for part in sorted(touched) if part in folders]
        rows = news.unionByName(spark.read.schema(STATE).option("basePath", out).parquet(*old).select(news.columns)) if old else news
        target = f"{out}/batch={batch_id:012d}"
        with_payments(materialize(earliest(rows))).repartition("part", "transaction_id").write.mode("overwrite").partitionBy("part").parquet(target)
        folders |= {part: f"{target}/part={part}" for part in touched}
        listed = spark.createDataFrame(sorted(folders.items()), "part int, folder string")
        listed.coalesce(1).write.mode("overwrite").parquet(f"{out}/current/v={batch_id:012d}")

    return merge


def part_folders(spark: SparkSession, out: str, before: int | None = None) -> dict[int, str]:
    current = latest_version(spark, f"{out}/current", before)
    return {} if current is None else {row["part"]: row["folder"] for row in spark.read.parquet(current).collect()}


def read_matches(spark: SparkSession, out: str) -> DataFrame:
    """Each referral and payment id that it names, with the earliest time at which it was paid, or null."""
    folders = [folder for _, folder in sorted(part_folders(spark, out).items())]
    rows = spark.read.schema(STATE).option("basePath", out).parquet(*folders) if folders else spark.createDataFrame([], STATE)
    return rows.where("referral_id is not null").select("referral_id", "transaction_id", "referral_at", "paid_at")


def run_payment_matching(
    spark: SparkSession, path: str, out: str | None = None, checkpoint: str | None = None, max_files_per_trigger: int | None = None
) -> str:
    """Match everything that has arrived; returns the table's folder. A later run goes on where this one stopped."""
    out, checkpoint = locations(spark, "streaming_payment_matching", path, out, checkpoint)
    query = (
        news_stream(spark, path, max_files_per_trigger)
        .writeStream.foreachBatch(merge_into(out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return out


def streaming_payment_matching(spark: SparkSession, path: str) -> DataFrame:
    """Which referrals are paid and since when, kept up to date while referrals and payments arrive."""
    return read_matches(spark, run_payment_matching(spark, path))
