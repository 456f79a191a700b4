"""Streaming runs: days are emitted once their next file is in, and restarts add nothing twice."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from skytrace.operators.cleaning import clean_tracks
from skytrace.operators.days import source_days
from skytrace.schema import POINT_COLUMNS
from skytrace.sources.tables import read_points, stored_days
from skytrace.streaming.daily import clean_as_days_finish, ingest_points
from tests.conftest import data_root, normalized


def _deliver(points, landing, days):
    for d in days:
        name = f"{d.isoformat()}.parquet"
        points.where(F.col("source_file") == name).write.mode("overwrite").parquet(f"{landing}/{name}")


def test_days_emitted_after_next_file_and_once(spark, scratch_dir):
    points = read_points(spark, os.path.join(data_root(), "sf0.001")).select(*POINT_COLUMNS)
    days = source_days(points)
    landing, work, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/work", f"{scratch_dir}/ckpt"

    _deliver(points, landing, days[:4])
    clean_as_days_finish(spark, landing, points.schema, work, ckpt)
    assert stored_days(spark, f"{work}/clean") == set(days[:3])

    clean_as_days_finish(spark, landing, points.schema, work, ckpt)   # restart, nothing new
    first = normalized(spark.read.parquet(f"{work}/clean").collect())

    _deliver(points, landing, days[4:])
    clean_as_days_finish(spark, landing, points.schema, work, ckpt)
    assert stored_days(spark, f"{work}/clean") == set(days[:-1])
    result = spark.read.parquet(f"{work}/clean").select(*POINT_COLUMNS, "track_date")
    assert normalized(result.collect()) == normalized(clean_tracks(points, days=days).collect())
    early = result.where(F.col("track_date") <= days[2])
    assert normalized(early.collect()) == first


def test_ingest_is_exactly_once_across_restarts(spark, scratch_dir):
    points = read_points(spark, os.path.join(data_root(), "sf0.001")).select(*POINT_COLUMNS)
    days = source_days(points)
    landing, raw, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/raw", f"{scratch_dir}/ckpt"
    _deliver(points, landing, days[:2])
    ingest_points(spark, landing, points.schema, raw, ckpt)
    _deliver(points, landing, days[2:])
    ingest_points(spark, landing, points.schema, raw, ckpt)
    ingest_points(spark, landing, points.schema, raw, ckpt)
    assert spark.read.parquet(raw).count() == points.count()
