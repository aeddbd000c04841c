"""Named Parquet tables under one root folder."""

from pyspark.sql import DataFrame, SparkSession

from vidlake.schemas import EVENT_SCHEMA, METRICS_SCHEMA, TOPIC_SCHEMA

# Fixed read schemas of the tables the jobs consume; nothing is inferred.
TABLE_SCHEMAS = {
    "view_events": EVENT_SCHEMA,
    "event_messages": TOPIC_SCHEMA,
    "metrics_archive": METRICS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its fixed schema when it has one."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(root, name))
    return df.select(*schema.fieldNames()) if schema is not None else df


def read_view_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "view_events")


def read_event_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "event_messages")


def read_metrics_archive(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "metrics_archive")


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landing folder as a file stream of ``<name>*.parquet`` files
    (``view_events.parquet``, ``view_events-000042.parquet``, ...); every new
    matching file is a new arrival."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("pathGlobFilter", f"{name}*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(root)
