"""Structured Streaming variants of the audit.

Input tables arrive as files in a folder; each job reads one of them as a
stream and keeps its progress in a checkpoint folder, so a restart after a
stop resumes at the first unprocessed file. Whole-row repeats are dropped by
streaming de-duplication, whose state holds every distinct row seen (exact
across the whole stream; use a disk-backed state store such as RocksDB for
large streams).
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refwatch.functions.time import utc_wall_clock
from refwatch.plans.clean import title_cased
from refwatch.plans.enrich import enrich
from refwatch.plans.rules import judge
from refwatch.schemas import INPUT_SCHEMAS
from refwatch.session import input_output
from refwatch.sources.tables import POS, read_tables, scan_position


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of the folder ``path`` as a file stream with ``_pos``.

    The table may be one file ``{name}.parquet`` or a folder of that name whose
    files arrive over time.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A glob on the table's name lets the source watch the parent folder for it.
    # Batches may arrive in folders of their own, as the batch reader accepts them.
    reader = reader.option("recursiveFileLookup", True)
    pattern = f"{path.rstrip('/')}/{name}.parq[u]et"
    return reader.parquet(pattern).withColumn(POS, scan_position())


def locations(spark: SparkSession, name: str, path: str, out: str | None, checkpoint: str | None) -> tuple[str, str]:
    """Output and progress folders, the same for each run over ``path``, so that a restart goes on where it stopped."""
    fixed = input_output(spark, name, path)
    if fixed is None and not (out and checkpoint):
        raise ValueError(f"{name} needs an output folder and a checkpoint folder")
    target = out or f"{fixed}/rows"
    return target, checkpoint or (f"{out.rstrip('/')}-progress" if out else f"{fixed}/progress")


# Verdicts -----------------------------------------------------------------------------

VERDICT_COLUMNS = ("referral_id", "updated_at", "transaction_id", "rule", "is_business_logic_valid")


def referral_verdict_stream(spark: SparkSession, path: str) -> DataFrame:
    """Streaming verdicts: referrals arrive as a stream, the other six tables are
    static reference data, and each referral row is judged as it arrives."""
    static = read_tables(spark, path)
    raw = stream_table(spark, path, "user_referrals")
    data_cols = [c for c in raw.columns if c != POS]
    distinct = title_cased("user_referrals", raw).dropDuplicates(data_cols)
    judged = judge(enrich(static, referrals=distinct))
    return judged.select(
        "referral_id", F.col("_updated_utc").alias("updated_at"), "transaction_id", "rule", "is_business_logic_valid"
    )


def run_referral_verdicts(spark: SparkSession, path: str, out: str | None = None, checkpoint: str | None = None) -> str:
    """Judge every referral that has arrived and append the verdicts to the
    Parquet table ``out``; returns the table's folder. Rerunning with the same
    ``checkpoint`` resumes where the last run stopped (the file sink commits
    each micro-batch exactly once)."""
    out, checkpoint = locations(spark, "streaming_referral_verdicts", path, out, checkpoint)
    query = (
        referral_verdict_stream(spark, path)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return out


def streaming_referral_verdicts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(run_referral_verdicts(spark, path)).select(*VERDICT_COLUMNS)


# Log roll-up ---------------------------------------------------------------------------


def log_rollup_stream(spark: SparkSession, path: str) -> DataFrame:
    """Per referral id, the latest event time and whether any event granted the
    reward, kept in streaming state; late and repeated events change nothing wrong
    because both measures are order-insensitive and idempotent."""
    logs = stream_table(spark, path, "user_referral_logs")
    return (
        logs.filter(F.col("user_referral_id").isNotNull())
        .groupBy("user_referral_id")
        .agg(
            F.max("created_at").alias("created_at"),
            F.coalesce(F.bool_or("is_reward_granted"), F.lit(False)).alias("is_reward_granted"),
        )
    )


def upsert_by_key(table: str, key: str):
    """A foreachBatch function that upserts each batch into the versioned
    Parquet table at ``table``: version ``batch_id`` holds the previous version
    with the batch's keys replaced. A replayed batch rewrites the same version."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = f"{table}/v={batch_id:012d}"
        previous = latest_version(spark, table, before=batch_id)
        merged = batch
        if previous is not None:
            merged = spark.read.parquet(previous).join(batch.select(key), key, "left_anti").unionByName(batch)
        merged.write.mode("overwrite").parquet(target)

    return write


def latest_version(spark: SparkSession, table: str, before: int | None = None) -> str | None:
    """Folder of the newest committed version of a versioned table (optionally older than ``before``)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(table)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return None
    versions = []
    for status in fs.listStatus(jvm_path):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            v = int(name[2:])
            if before is None or v < before:
                versions.append((v, status.getPath().toString()))
    return max(versions)[1] if versions else None


def run_log_rollup(spark: SparkSession, path: str, out: str | None = None, checkpoint: str | None = None) -> str:
    """Process every arrived log event and upsert the roll-up state table ``out``."""
    out, checkpoint = locations(spark, "streaming_log_rollup", path, out, checkpoint)
    query = (
        log_rollup_stream(spark, path)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_by_key(out, "user_referral_id"))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return out


def streaming_log_rollup(spark: SparkSession, path: str) -> DataFrame:
    table = run_log_rollup(spark, path)
    current = latest_version(spark, table)
    if current is None:
        return spark.createDataFrame([], "user_referral_id string, created_at timestamp, is_reward_granted boolean")
    return spark.read.parquet(current)


# Monthly counts -----------------------------------------------------------------------


def monthly_count_streams(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Two running aggregates per UTC month: distinct whole rows and distinct referral ids."""
    raw = stream_table(spark, path, "user_referrals")
    data_cols = [c for c in raw.columns if c != POS]
    month = F.date_format(F.col("_utc"), "yyyy-MM")
    with_month = raw.withColumn("_utc", utc_wall_clock("referral_at"))
    rows = with_month.dropDuplicates(data_cols).groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("referrals"))
    ids = (
        with_month.withColumn("month", month)
        .dropDuplicates(["month", "referral_id"])
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("referral_ids"))
    )
    return rows, ids


def run_monthly_counts(spark: SparkSession, path: str, out: str | None = None, checkpoint: str | None = None) -> str:
    out, checkpoint = locations(spark, "streaming_monthly_counts", path, out, checkpoint)
    rows, ids = monthly_count_streams(spark, path)
    for name, stream in (("rows", rows), ("ids", ids)):
        query = (
            stream.writeStream.outputMode("update")
            .foreachBatch(upsert_by_key(f"{out}/{name}", "month"))
            .option("checkpointLocation", f"{checkpoint}/{name}")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    return out


def streaming_monthly_counts(spark: SparkSession, path: str) -> DataFrame:
    out = run_monthly_counts(spark, path)
    rows = spark.read.parquet(latest_version(spark, f"{out}/rows"))
    ids = spark.read.parquet(latest_version(spark, f"{out}/ids"))
    return rows.join(ids, "month", "full").select(
        "month",
        F.coalesce(F.col("referrals"), F.lit(0)).cast("long").alias("referrals"),
        F.coalesce(F.col("referral_ids"), F.lit(0)).cast("long").alias("referral_ids"),
    )
