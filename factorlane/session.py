"""Where jobs keep their outputs.

Jobs that write tables (the store, factor tables, report outputs) and jobs that
cut lineage need a folder every executor can reach.  The library reads it from
the session: ``spark.checkpoint.dir`` as configured for the cluster, the directory
set with ``SparkContext.setCheckpointDir``, or else a folder in the warehouse, which a
cluster shares too.  It is never a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_shared"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``Dataset.checkpoint`` at the shared folder if it is not set yet."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")


def checkpoint_partitioned(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, keeping its hash partitioning.

    A checkpoint records the output partitioning of the plan that produced it,
    but an adaptive plan reports none before it has run, so later operators
    keyed like the data would shuffle it again.  The checkpoint is therefore
    planned with adaptive execution off; the setting is restored afterwards.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    key = "spark.sql.adaptive.enabled"
    previous = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        return df.checkpoint()
    finally:
        spark.conf.set(key, previous)


def partitions_for(spark: SparkSession, n: int, per_task: int) -> int:
    """Partitions that hold about ``per_task`` of ``n`` things each, and no fewer than the session's default."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n // per_task))


def stable_token(*parts: object) -> str:
    """Short deterministic token naming a job's folder for the given inputs."""
    return hashlib.sha1("\x1f".join(map(str, parts)).encode()).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, *key: object) -> str:
    """Stable folder of one job over given inputs (kept across reruns)."""
    return f"{shared_dir(spark)}/factorlane/{job}/{stable_token(*key)}"


def run_dir(spark: SparkSession, job: str) -> str:
    """Fresh folder for one run of a job's outputs."""
    return f"{shared_dir(spark)}/factorlane/{job}/run-{uuid.uuid4().hex[:12]}"
