"""Session settings the jobs are designed for, and scratch locations.

On a cluster the session comes from the platform; ``local_session`` builds an
equivalent single-machine session for development and tests. Adaptive query
execution stays on so Spark can turn joins with small masters into broadcast
joins at run time (only after measuring the shuffled side), coalesce small
partitions and split skewed join partitions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "orderlake",
                  driver_memory: str = "16g") -> SparkSession:
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    builder = builder.config("spark.driver.memory", driver_memory)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


#: Folders of the intermediate tables that this process wrote and hasn't removed.
_intermediate: list[str] = []


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    The cluster's ``spark.checkpoint.dir`` is used when set. Otherwise a
    folder under the session's warehouse directory (the shared location of
    managed tables) is registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def output_root(spark: SparkSession) -> str:
    """Default location for published tables and files when the caller names none."""
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{base}/orderlake"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    Iterative jobs (the repair loop) and operators read by many consumers
    would otherwise carry an ever larger plan; the written table keeps plans
    small and survives the loss of executors.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    _intermediate.append(path)
    return spark.read.parquet(path)


def remove_intermediate(spark: SparkSession) -> int:
    """Remove the intermediate tables that this process wrote, and return their number.

    Call it once the results of the jobs so far have been read or written: results that
    haven't been can't be computed afterwards.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    n = len(_intermediate)
    while _intermediate:
        path = hadoop.Path(_intermediate.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return n
