"""Current state per key, reduced from the snapshot and event logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refwatch.operators.rows import distinct_first, latest_non_null, latest_row, order_nulls_last
from refwatch.plans.clean import clean_leads, clean_members, clean_referral_logs, clean_referrals
from refwatch.session import input_output, materialize
from refwatch.sources.tables import POS, read_tables

MEMBER_COLUMNS = ("id", "name", "phone_number", "homeclub", "timezone_homeclub", "membership_expired_at", "is_deleted")
LEAD_COLUMNS = ("id", "source_category", "created_at", "preferred_location", "timezone_location", "current_status")


def member_state(clean_user_logs: DataFrame) -> DataFrame:
    """Per user_id, each column's last non-null value by localised expiry
    (nulls latest), ties by stored order."""
    order = order_nulls_last(F.col("membership_expired_at"))
    return latest_non_null(clean_user_logs, "user_id", order, MEMBER_COLUMNS).select("user_id", *MEMBER_COLUMNS)


def lead_state(clean_lead_log: DataFrame) -> DataFrame:
    """Per lead_id, each column's last non-null value by local created_at (nulls
    latest), ties by stored order."""
    order = order_nulls_last(F.col("created_at"))
    return latest_non_null(clean_lead_log, "lead_id", order, LEAD_COLUMNS).select("lead_id", *LEAD_COLUMNS)


def log_rollup(clean_logs: DataFrame) -> DataFrame:
    """Per user_referral_id: the last non-null created_at in stored order and
    whether any event granted the reward (false when none did or all are null)."""
    return (
        clean_logs.filter(F.col("user_referral_id").isNotNull())
        .groupBy("user_referral_id")
        .agg(
            F.max_by("created_at", F.when(F.col("created_at").isNotNull(), F.col(POS))).alias("created_at"),
            F.coalesce(F.bool_or("is_reward_granted"), F.lit(False)).alias("is_reward_granted"),
        )
    )


def log_rollup_by_time(logs: DataFrame) -> DataFrame:
    """Per user_referral_id: the greatest created_at and whether any event granted
    the reward. Order and repeats do not matter, so raw rows are used."""
    return (
        logs.filter(F.col("user_referral_id").isNotNull())
        .groupBy("user_referral_id")
        .agg(
            F.max("created_at").alias("created_at"),
            F.coalesce(F.bool_or("is_reward_granted"), F.lit(False)).alias("is_reward_granted"),
        )
    )


def latest_member_state(spark: SparkSession, path: str) -> DataFrame:
    return member_state(clean_members(read_tables(spark, path).user_logs))


def latest_lead_state(spark: SparkSession, path: str) -> DataFrame:
    return lead_state(clean_leads(read_tables(spark, path).lead_log))


def referral_log_rollup(spark: SparkSession, path: str) -> DataFrame:
    return log_rollup(clean_referral_logs(read_tables(spark, path).user_referral_logs))


def referral_log_rollup_corrected(spark: SparkSession, path: str) -> DataFrame:
    return log_rollup_by_time(read_tables(spark, path).user_referral_logs)


# Current referral version ------------------------------------------------------------

VERSION_COLUMNS = (
    "referral_at", "updated_at", "user_referral_status_id", "referral_reward_id", "referrer_id", "transaction_id",
)


def _version_order(df: DataFrame):
    # Greatest updated_at wins, a null updated_at ranks below every time, and
    # among equal times the later stored row wins.
    return F.struct(F.col("updated_at").isNotNull().alias("has_time"), F.col("updated_at").alias("t"), F.col(POS).alias("p"))


def current_versions(clean_refs: DataFrame) -> DataFrame:
    """One row per referral_id, taken whole from its latest version, with the
    number of distinct versions seen. ``_pos`` of the winning row is kept so a
    later batch can be merged by the same rule."""
    winner = latest_row(clean_refs, "referral_id", _version_order(clean_refs), (*VERSION_COLUMNS, POS))
    counts = clean_refs.filter(F.col("referral_id").isNotNull()).groupBy("referral_id").agg(
        F.count(F.lit(1)).alias("versions")
    )
    return winner.join(counts, "referral_id").select("referral_id", *VERSION_COLUMNS, "versions", POS)


def merge_versions(current: DataFrame, history: DataFrame, batch_clean_refs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert a batch of cleaned referral rows into a current-versions table.

    ``history`` holds every distinct referral row seen so far (data columns and
    ``_pos``). Batch rows equal to a seen row in every column (null equal to
    null) are copies and change nothing; the remaining rows are new versions.
    The winner of the union is the winner of the two winners, and version counts
    add up. Returns the new (current, history).
    """
    data = [c for c in batch_clean_refs.columns if c != POS]
    batch = distinct_first(batch_clean_refs)
    seen = history.select(*[F.col(c).alias(f"_seen_{c}") for c in data])
    match = F.col("referral_id") == F.col("_seen_referral_id")
    for c in data:
        match = match & F.col(c).eqNullSafe(F.col(f"_seen_{c}"))
    # Equal rows share referral_id, so the anti-join is keyed on it.
    fresh = batch.join(seen, match, "left_anti")
    incoming = current_versions(fresh)
    both = current.unionByName(incoming)
    winner = latest_row(both, "referral_id", _version_order(both), (*VERSION_COLUMNS, POS))
    counts = both.groupBy("referral_id").agg(F.sum("versions").cast("long").alias("versions"))
    merged = winner.join(counts, "referral_id").select("referral_id", *VERSION_COLUMNS, "versions", POS)
    return merged, history.unionByName(fresh.select(*history.columns))


def upsert_current_versions(spark: SparkSession, target: str, batch_clean_refs: DataFrame) -> DataFrame:
    """Merge a batch into the current-referrals table stored at ``target``.

    The table is kept in versions ``{target}/v=N`` (``current`` and ``history``);
    each merge writes the next version from the previous one, so a failed merge
    leaves the previous version intact. Returns the new current table.
    """
    versions = _versions(spark, target)
    if versions:
        number, folder = versions[-1]
        current = spark.read.parquet(f"{folder}/current")
        history = spark.read.parquet(f"{folder}/history")
        current, history = merge_versions(current, history, batch_clean_refs)
        number += 1
    else:
        number = 0
        history = distinct_first(batch_clean_refs)
        current = current_versions(history)
    folder = f"{target.rstrip('/')}/v={number:06d}"
    history.write.mode("overwrite").parquet(f"{folder}/history")
    current.write.mode("overwrite").parquet(f"{folder}/current")
    return spark.read.parquet(f"{folder}/current")


def _versions(spark: SparkSession, target: str) -> list[tuple[int, str]]:
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(target)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "current/_SUCCESS")):
            out.append((int(name[2:]), status.getPath().toString()))
    return sorted(out)


def latest_referral_version(spark: SparkSession, path: str) -> DataFrame:
    """Current row per referral id. With an output folder configured, the
    referrals are merged into the current-referrals table that earlier runs over ``path`` left there."""
    refs = clean_referrals(read_tables(spark, path).user_referrals)
    target = input_output(spark, "latest_referral_version", path)
    current = current_versions(refs) if target is None else upsert_current_versions(spark, target, refs)
    return current.drop(POS)


# Member state history ----------------------------------------------------------------

TRACKED = ("homeclub", "timezone_homeclub", "membership_expired_at", "is_deleted")


def state_changes(clean_user_logs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Snapshots whose tracked columns differ from the member's previous
    snapshot (null equal to null), plus each member's first snapshot.

    The previous snapshot is found without gathering a member's snapshots in
    one task: rows are range-partitioned on (member, order), which splits a
    member with many snapshots over several partitions; ``lag`` runs within
    each (member, partition) chunk, and the first row of a chunk takes the
    last row of the member's previous chunk from a table with one row per chunk.
    """
    spark = clean_user_logs.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    members = clean_user_logs.filter(F.col("user_id").isNotNull())
    order = [F.col("membership_expired_at").isNull(), F.col("membership_expired_at"), F.col(POS)]
    order_key = F.struct(*[o.alias(f"k{i}") for i, o in enumerate(order)])
    tagged = materialize(
        members.repartitionByRange(n, F.col("user_id"), *order).withColumn("_chunk", F.spark_partition_id())
    )
    tracked = F.struct(*[F.col(c) for c in TRACKED])
    w = Window.partitionBy("user_id", "_chunk").orderBy(*order)
    with_prev = tagged.withColumn("_prev", F.lag(tracked).over(w)).withColumn("_first_in_chunk", F.row_number().over(w) == 1)
    # One row per (member, chunk): the chunk's last snapshot, then the previous chunk's.
    chunk_last = tagged.groupBy("user_id", "_chunk").agg(F.max_by(tracked, order_key).alias("_last"))
    chunks = Window.partitionBy("user_id").orderBy("_chunk")
    chunk_prev = chunk_last.select("user_id", "_chunk", F.lag("_last").over(chunks).alias("_chunk_prev"))
    joined = with_prev.join(chunk_prev, ["user_id", "_chunk"], "left")
    prev = F.when(F.col("_first_in_chunk"), F.col("_chunk_prev")).otherwise(F.col("_prev"))
    first = prev.isNull()
    flags = {f"_ch_{c}": ~F.col(c).eqNullSafe(prev[c]) for c in TRACKED}
    flagged = joined.withColumn("_first", first).withColumns(flags)
    changed = F.concat_ws(",", *[F.when(F.col(f"_ch_{c}"), F.lit(c)) for c in TRACKED])
    keep = F.col("_first") | F.greatest(*[F.col(f"_ch_{c}") for c in TRACKED])
    return flagged.filter(keep).select(
        "user_id", "id", *TRACKED, F.when(F.col("_first"), F.lit("")).otherwise(changed).alias("changed")
    )


def referrer_state_history(spark: SparkSession, path: str) -> DataFrame:
    return state_changes(clean_members(read_tables(spark, path).user_logs))
