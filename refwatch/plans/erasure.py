"""Erasure of names and phone numbers from the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refwatch.operators.joins import left_lookup
from refwatch.plans.clean import clean_members
from refwatch.plans.state import member_state
from refwatch.session import fresh_output, materialize
from refwatch.sources.tables import POS, AuditTables, read_tables

#: Per table, the column that names a person and the columns to erase with it.
PERSONAL = {
    "user_logs": ("user_id", ("name", "phone_number")),
    "user_referrals": ("referee_id", ("referee_name", "referee_phone")),
}


def deleted_members(tables: AuditTables) -> DataFrame:
    return member_state(clean_members(tables.user_logs)).where("is_deleted").select("user_id")


def erase(tables: AuditTables, ids: DataFrame, target: str) -> DataFrame:
    """Write the member snapshots and referrals anew below ``target``, without the personal data of ``ids`` (``user_id``).

    Every other cell, all rows and their stored order stay, so verdicts don't change. The given tables are left as
    they are: readers move to ``{target}/{table}.parquet`` once both are written, and a run that was
    stopped leaves nothing half erased. Ids compare exactly.

    Returns one row per id with the number of ``snapshots`` and ``referrals`` that lost a value.
    """
    ids = materialize(ids.select("user_id").where("user_id is not null").distinct())
    counts = ids
    for (name, (person, columns)), counted in zip(PERSONAL.items(), ("snapshots", "referrals")):
        df = tables.get(name)
        marked = left_lookup(df, ids, person, "user_id", ["user_id"], salt_nulls=True, rename={"user_id": "_erased"})
        kept = marked.withColumns({c: F.when(F.col("_erased").isNull(), F.col(c)) for c in columns}).select(df.columns)
        # Files are read in the order of their names, so one range of positions for each file keeps the stored order.
        kept.repartitionByRange(POS).sortWithinPartitions(POS).drop(POS).write.mode("error").parquet(f"{target.rstrip('/')}/{name}.parquet")
        lost = df.where(F.coalesce(*columns).isNotNull()).groupBy(F.col(person).alias("user_id")).agg(F.count("*").alias(counted))
        counts = counts.join(lost, "user_id", "left")
    return counts.select("user_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("snapshots", "referrals")])


def personal_data_erasure(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Erase deleted members' names and phone numbers; what was erased for each of them.

    The new tables go to ``target``, or to a new folder under the output folder.
    """
    tables = read_tables(spark, path)
    target = target or fresh_output(spark, "personal_data_erasure")
    if target is None:
        raise ValueError("personal_data_erasure needs a folder for the new tables")
    return erase(tables, deleted_members(tables), target)
