"""Session settings the jobs rely on, and the shared folder they write into."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job's semantics depend on.

    All timestamps are UTC. JSON bodies that repeat a key keep the last value,
    as Python's json module does, instead of being treated as unparseable.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables.

    It is the session's ``spark.checkpoint.dir``. A session without that setting
    uses a folder in its SQL warehouse, which all machines share as well.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/feedlake-checkpoints")
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/feedlake/{job}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as a Parquet table in the shared folder and read again.

    Later steps then start from files that outlive any executor.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
