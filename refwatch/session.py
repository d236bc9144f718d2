"""Session-level helpers: durable materialisation and output locations."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.refwatch.output.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the cluster, or None when none is named.

    The folder comes from the SparkContext or, failing that, from the
    ``spark.checkpoint.dir`` setting, which is then installed on the context.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if named:
        sc.setCheckpointDir(named)
        return sc.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Store a frame that later steps read more than once, and cut its lineage.

    It is written once to the cluster's shared checkpoint folder, so it survives
    lost executors. Fails when no folder is named, since loops would otherwise
    compute all their earlier rounds again and again.
    """
    if checkpoint_dir(df.sparkSession) is None:
        raise RuntimeError("name a shared folder in spark.checkpoint.dir")
    return df.checkpoint(eager=True)


def store_table(df: DataFrame) -> tuple[DataFrame, str]:
    """Like materialize, as a compressed table in a new folder beside the checkpoints.

    Spark then knows the table's size and reads only the columns asked for. The
    caller removes the folder with drop_table when nothing reads it any more.
    """
    root = checkpoint_dir(df.sparkSession)
    if root is None:
        raise RuntimeError("name a shared folder in spark.checkpoint.dir")
    folder = f"{root.rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder), folder


def drop_table(spark: SparkSession, folder: str) -> None:
    """Remove a folder that store_table made in this run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def output_root(spark: SparkSession) -> str | None:
    """Folder under which jobs write their tables when no path is passed: the
    ``refwatch.output.dir`` setting, else ``refwatch`` in the session's warehouse."""
    named = spark.conf.get(OUTPUT_DIR_CONF, None)
    if named:
        return named
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
    return f"{warehouse.rstrip('/')}/refwatch" if warehouse else None


def fresh_output(spark: SparkSession, name: str) -> str | None:
    """A new, unused folder for one run of job ``name`` under the output root."""
    root = output_root(spark)
    if root is None:
        return None
    return f"{root.rstrip('/')}/{name}/{uuid.uuid4().hex}"


def input_output(spark: SparkSession, name: str, path: str) -> str | None:
    """The fixed folder of job ``name`` for the input ``path``, where a later run goes on."""
    root = output_root(spark)
    key = hashlib.sha256(path.rstrip("/").encode()).hexdigest()[:16]
    return None if root is None else f"{root.rstrip('/')}/{name}/{key}"


def stable_output(spark: SparkSession, name: str) -> str | None:
    """The fixed folder of job ``name``: reruns replace what is there."""
    root = output_root(spark)
    if root is None:
        return None
    return f"{root.rstrip('/')}/{name}"
