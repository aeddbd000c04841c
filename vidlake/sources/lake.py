"""The daily-metrics lake: Snappy Parquet in Hive-style directories
``event_date=<day>/country=<c>/device=<d>/``.

NULL partition values go to Spark's default partition directory and read
back as NULL.  Rows are repartitioned by the three directory columns before
a write, so every write adds one file per directory instead of one per task
and directory.  Metrics rows are already aggregated (at most one per title
in a directory), which bounds the rows any one writer task receives.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.schemas import LAKE_PARTITIONS, MERGEABLE_METRICS_SCHEMA, METRICS_SCHEMA
from vidlake.sources.workspace import materialised, path_exists

# Largest file a single writer task produces inside one directory.
MAX_RECORDS_PER_FILE = 5_000_000


def _by_directory(metrics: DataFrame) -> DataFrame:
    """Hash-partition rows by lake directory into the session's shuffle
    partition count.

    The count is explicit on purpose: the cost of a lake write is per file,
    not per byte, so adaptive execution must not merge the partitions of
    many small directories into a few tasks that then write every file one
    after another.  Each directory still lands in exactly one task.
    """
    n = int(metrics.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return metrics.repartition(n, *LAKE_PARTITIONS)


def _writer(metrics: DataFrame, max_records: int = MAX_RECORDS_PER_FILE):
    return (
        _by_directory(metrics)
        .write.partitionBy(*LAKE_PARTITIONS)
        .option("compression", "snappy")
        .option("maxRecordsPerFile", max_records)
    )


def write_metrics(metrics: DataFrame, path: str) -> None:
    """Append metrics to the lake; other days are never touched."""
    _writer(metrics).mode("append").parquet(path)


def replace_metrics_partitions(metrics: DataFrame, path: str, max_records: int = MAX_RECORDS_PER_FILE) -> None:
    """Write metrics, replacing only the directories the frame has rows for.

    This is Spark's dynamic partition overwrite: a rerun over the same input
    replaces its own output instead of adding a second copy, and directories
    the frame does not touch keep their files.
    """
    _writer(metrics, max_records).option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)


def replace_lake(metrics: DataFrame, path: str) -> None:
    """Write metrics in place of everything the lake holds."""
    _writer(metrics).option("partitionOverwriteMode", "static").mode("overwrite").parquet(path)


def replace_days(metrics: DataFrame, path: str) -> None:
    """Write metrics in place of all rows that the lake holds of their days.

    Directories with new rows are replaced together.  A day that also has other
    directories, for example of a country that a rerun no longer finds, is
    written as a whole instead, which removes them.
    """
    spark = metrics.sparkSession
    if not path_exists(spark, path):
        return replace_metrics_partitions(metrics, path)
    staged = materialised(metrics, "lake-staging")
    kept = partition_keys(on_days(read_metrics(spark, path), days_of(staged)))
    new = partition_keys(staged)
    outdated = days_of(kept.join(new, [kept[c].eqNullSafe(new[c]) for c in LAKE_PARTITIONS], "left_anti"))
    for day in outdated:
        replace_day(_by_directory(staged), path, day, LAKE_PARTITIONS)
    others = [day for day in days_of(staged) if day not in outdated]
    replace_metrics_partitions(on_days(staged, others), path)


def replace_day(rows: DataFrame, path: str, day, levels: list[str]) -> None:
    """Write the rows of one day in place of its whole directory; none leave it empty.

    ``levels`` are the directory columns, event_date first.
    """
    name = "__HIVE_DEFAULT_PARTITION__" if day is None else day
    writer = on_days(rows, [day]).drop("event_date").write.partitionBy(*levels[1:])
    writer = writer.option("compression", "snappy").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    writer.option("partitionOverwriteMode", "static").mode("overwrite").parquet(f"{path}/event_date={name}")


def days_of(metrics: DataFrame) -> list:
    """The distinct days of a metrics frame; None stands for rows without one."""
    return [r["event_date"] for r in metrics.select("event_date").distinct().collect()]


def on_days(metrics: DataFrame, days: list) -> DataFrame:
    """Rows of the given days; on the lake only their directories are read."""
    named = F.col("event_date").isin([day for day in days if day is not None])
    return metrics.where(named | F.col("event_date").isNull() if None in days else named)


def read_metrics(spark: SparkSession, path: str, schema=METRICS_SCHEMA) -> DataFrame:
    """Load the lake with a fixed schema, columns in schema order.

    Partition values are typed by the schema (no inference) and default
    partitions read back as NULL.  A root that does not exist gives an empty
    frame with the same columns; any other error is raised.
    """
    try:
        df = spark.read.schema(schema).option("basePath", path).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise
    return df.select(*schema.fieldNames())


def compact_lake(spark: SparkSession, path: str, schema=MERGEABLE_METRICS_SCHEMA) -> None:
    """Rewrite each directory that holds several files as one file.

    The rows are first written to a staging folder, so none is lost if the job
    stops.  Parquet folders have no atomic swap: while a directory is replaced,
    a reader can find it empty for a moment.
    """
    files = read_metrics(spark, path, schema).select(*LAKE_PARTITIONS, F.col("_metadata.file_path").alias("file")).distinct()
    crowded = files.groupBy(*LAKE_PARTITIONS).agg(F.count("*").alias("files")).where("files > 1").select(*LAKE_PARTITIONS)
    rows = restrict_to_partitions(read_metrics(spark, path, schema), crowded)
    replace_metrics_partitions(materialised(rows, "compaction-staging"), path, max_records=0)


def partition_keys(metrics: DataFrame) -> DataFrame:
    """Distinct directory keys a metrics frame writes to."""
    return metrics.select(*LAKE_PARTITIONS).distinct()


def restrict_to_partitions(lake: DataFrame, keys: DataFrame) -> DataFrame:
    """Lake rows whose directory is one of ``keys`` (NULL equal to NULL)."""
    return lake.join(keys, [lake[c].eqNullSafe(keys[c]) for c in LAKE_PARTITIONS], "left_semi")
