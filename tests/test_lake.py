import glob
import os

import pytest

from tests.helpers import spark_rows
from vidlake.operators.events import decode_events
from vidlake.operators.metrics import daily_metrics
from vidlake.schemas import LAKE_PARTITIONS, METRICS_COLUMNS
from vidlake.sources import lake
from vidlake.sources.tables import read_metrics_archive


def _files(path):
    return sorted(p for p in glob.glob(f"{path}/**/*.parquet", recursive=True))


def test_round_trip_keeps_rows_order_types_and_nulls(spark, data_dir, scratch):
    archive = read_metrics_archive(spark, f"{data_dir}/odd")
    path = f"{scratch}/lake"
    lake.write_metrics(archive, path)
    back = lake.read_metrics(spark, path)
    assert back.columns == METRICS_COLUMNS
    assert back.schema == archive.schema
    assert spark_rows(back) == spark_rows(archive)
    assert glob.glob(f"{path}/event_date=*/country=__HIVE_DEFAULT_PARTITION__/device=*")
    assert all(f.endswith(".snappy.parquet") for f in _files(path))
    levels = os.path.relpath(_files(path)[0], path).split(os.sep)[:3]
    assert [lvl.split("=")[0] for lvl in levels] == LAKE_PARTITIONS


def test_missing_root_reads_empty(spark, scratch):
    df = lake.read_metrics(spark, f"{scratch}/nothing-here")
    assert df.columns == METRICS_COLUMNS and df.count() == 0


def test_append_keeps_other_days(spark, data_dir, scratch):
    archive = read_metrics_archive(spark, f"{data_dir}/odd")
    path = f"{scratch}/lake"
    lake.write_metrics(archive.where("event_date < '2025-05-10'"), path)
    lake.write_metrics(archive.where("event_date >= '2025-05-10' or event_date is null"), path)
    assert spark_rows(lake.read_metrics(spark, path)) == spark_rows(archive)


def test_compaction_leaves_one_file_per_directory(spark, data_dir, scratch):
    archive = read_metrics_archive(spark, f"{data_dir}/odd")
    path = f"{scratch}/lake"
    archive.repartition(12).write.partitionBy(*LAKE_PARTITIONS).parquet(path)
    before = len(_files(path))
    lake.compact_lake(spark, path)
    dirs = {os.path.dirname(f) for f in _files(path)}
    assert len(_files(path)) == len(dirs) < before
    assert spark_rows(lake.read_metrics(spark, path)) == spark_rows(archive)


def test_restated_keys_resolve_to_the_row_written_last(spark, scratch):
    import datetime as dt
    import time

    from vidlake.operators.metrics import merge_restated_metrics
    from vidlake.schemas import METRICS_SCHEMA

    key = (dt.date(2025, 5, 3), "movie_9", "US", None)
    path = f"{scratch}/lake"
    lake.write_metrics(spark.createDataFrame([(*key, 5, 50, 4.0, 1), (dt.date(2025, 5, 4), "movie_9", "US", "web", 1, 1, None, 0)], METRICS_SCHEMA), path)
    time.sleep(1.1)
    lake.write_metrics(spark.createDataFrame([(*key, 7, 70, 3.5, 2)], METRICS_SCHEMA), path)
    merged = {tuple(r)[:4]: tuple(r)[4:] for r in merge_restated_metrics(lake.read_metrics(spark, path)).collect()}
    assert merged[key] == (7, 70, 3.5, 2)
    assert len(merged) == 2
