"""Replay-safe micro-batch sinks and their readers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidlake.schemas import MERGEABLE_METRICS_SCHEMA, METRIC_KEYS
from vidlake.sources import lake
from vidlake.sources.workspace import materialised

BATCH_COLUMN = "batch_id"


def lake_append_writer(lake_path: str, run: str):
    """foreachBatch function: add each batch's metrics to the lake once.

    Rows already in the lake stay.  New rows carry the name of the run, the same
    after every restart, and of the batch; a replayed batch adds only those that
    it had not written before it stopped.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        name = f"{run}#{batch_id}"
        rows = materialised(batch.withColumn("written_by", F.lit(name)), "closed-days")
        days = lake.days_of(rows)
        if not days:
            return
        there = lake.on_days(lake.read_metrics(batch.sparkSession, lake_path, MERGEABLE_METRICS_SCHEMA), days)
        there = there.where(F.col("written_by") == name)
        lake.write_metrics(rows.join(there, [rows[c].eqNullSafe(there[c]) for c in METRIC_KEYS], "left_anti"), lake_path)

    return write


def batch_folder_writer(root: str):
    """foreachBatch function: store each batch under ``batch_id=<n>``.

    Overwriting the batch's own folder makes a replay harmless.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/{BATCH_COLUMN}={batch_id}")

    return write


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType(), True)])


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All batch folders under ``root`` with their ``batch_id``; empty if none."""
    return lake.read_metrics(spark, root, _with_batch(schema))


def read_newest_per_key(spark: SparkSession, root: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Newest row per key across batch folders (an update-mode table).

    ``max_by`` over the batch id is a partial aggregate: each task keeps only
    its newest row per key before the shuffle.
    """
    rows = read_batches(spark, root, schema)
    values = [c for c in schema.fieldNames() if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_COLUMN).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def read_latest_batch(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The rows of the newest batch folder (a complete-mode snapshot).

    The newest batch id is a scalar subquery on the partition column, so
    only that folder is scanned.
    """
    rows = read_batches(spark, root, schema)
    newest = rows.agg(F.max(BATCH_COLUMN)).scalar()
    return rows.where(F.col(BATCH_COLUMN) == newest).select(*schema.fieldNames())


def rank_within(df: DataFrame, group: list[str], order: list, k: int, name: str = "rank") -> DataFrame:
    """First k rows per group by ``order``, numbered 1..k."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= k)
