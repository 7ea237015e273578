"""Session settings and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: adaptive execution (partition coalescing
# to about 256 MB per task and skew-join splitting at run time), scan splits of
# 256 MB, UTC dates, and Arrow for pandas stages. On a large cluster set
# spark.sql.shuffle.partitions to the input size divided by about 256 MB (for
# 100 TB of readings, some 400,000) and let adaptive execution merge the
# small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings above to an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``), where jobs keep checkpoints, stream
    state and written snapshots, and which ``DataFrame.checkpoint`` uses.

    A session in local mode without one gets a fresh folder on this machine,
    which is then the whole cluster; any other session must name one."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder:
        return folder
    named = sc.getConf().get("spark.checkpoint.dir", None)
    if not named and sc.master.startswith("local"):
        named = tempfile.mkdtemp(prefix="wattspark-")
    if not named:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(named)
    return sc.getCheckpointDir()


def lasting_folder(spark: SparkSession) -> str:
    """The part of the shared folder that later sessions see as well: Spark gives each
    session a folder of its own inside the one that was named."""
    return os.path.dirname(shared_folder(spark).rstrip("/"))


def spread(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` dealt by ``keys`` for work that costs much time on few bytes, such as
    fitting a model per series: adaptive execution leaves a given number of
    partitions as it is, but would gather such small ones in a single task."""
    spark = rows.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return rows.repartition(tasks, *keys)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return os.path.join(shared_folder(spark), f"{job}-{uuid.uuid4().hex[:12]}")
