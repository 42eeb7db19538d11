"""Spark session setup and scratch paths on storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession

# Results do not depend on these settings, so any other session works too.
SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimise skewed joins even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile longer methods, which codegen would produce for rows of about fifty typed columns.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every column nearly doubles the calls needed to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# On a single node, data volumes are small and listing files on the driver is cheaper than a distributed listing job.
LOCAL_SPARK_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "2000",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, the one passed to `spark-submit` is used."""
    builder = SparkSession.builder.appName("ledgerloom").config(
        map={**SPARK_CONF, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_single_node(spark):
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        for key, value in {**LOCAL_SPARK_CONF, **shuffle_conf}.items():
            spark.conf.set(key, spark.conf.get(key, value))
    return spark


def is_single_node(spark: SparkSession) -> bool:
    """Return whether all executors run locally and share this machine's file system."""
    return spark.sparkContext.master.startswith("local")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path below the shared folder that the session names in `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_single_node(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
