"""Intermediate tables that several later steps read.

They are written once under the folder all executors share, so a lost executor
costs only its running tasks, and they stay there until the cluster's usual
clean-up of that folder: results are evaluated lazily and may still read them.
"""

from pyspark.sql import DataFrame

from vidlake.sources.workspace import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
