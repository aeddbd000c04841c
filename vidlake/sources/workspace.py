"""Working folders for jobs that write (lakes, checkpoints, staging).

All of them live under the shared folder the cluster names in
``spark.checkpoint.dir``, never on a machine-local disk, so executors on any
node and a restarted driver see the same files.  Each call returns a new,
unique sub-folder.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path ``<checkpoint dir>/vidlake/<name>-<uuid>`` (not created)."""
    return f"{work_root(spark)}/vidlake/{name}-{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def materialised(df: DataFrame, name: str) -> DataFrame:
    """The frame's rows, computed once and read back from a working folder.

    The folder stays until the cluster's usual clean-up of its checkpoint
    directory, as lazy results may still read it.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def streaming_session(spark: SparkSession, state_partitions: int | None = None) -> SparkSession:
    """A session for starting a stateful streaming query.

    A stateful query fixes its number of state partitions in the checkpoint
    at its first start, from ``spark.sql.shuffle.partitions``.  That setting
    is usually tuned for batch shuffles; the state is better spread over the
    cluster's cores.  The returned session shares the SparkContext (and so
    the executors and the checkpoint folder) but has its own SQL settings,
    leaving the caller's session untouched.
    """
    child = spark.newSession()
    for key in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled"):
        value = spark.conf.get(key, None)
        if value is not None:
            child.conf.set(key, value)
    child.conf.set("spark.sql.shuffle.partitions", str(state_partitions or spark.sparkContext.defaultParallelism))
    return child
