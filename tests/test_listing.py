"""Listings of folders and buckets as tables."""

from __future__ import annotations

import os

from skytrace.operators.listing import daily_files, list_files, stage_days


def test_list_files_is_recursive_and_reads_only_metadata(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/archive")
    for name in ("2022-01-01.parquet", "2022-01-02.parquet", "archive/2021-12-31.parquet",
                 "notes.txt"):
        with open(f"{scratch_dir}/{name}", "wb") as f:
            f.write(b"x" * 10)
    rows = list_files(spark, scratch_dir).collect()
    names = sorted(r["path"].split(scratch_dir, 1)[1].lstrip("/") for r in rows)
    assert names == ["2022-01-01.parquet", "2022-01-02.parquet", "archive/2021-12-31.parquet",
                     "notes.txt"]
    assert {r["size_bytes"] for r in rows} == {10}


def test_daily_files_are_top_level_and_case_sensitive(spark):
    objects = spark.createDataFrame(
        [("2022-01-01.parquet",), ("2022-01-01.PARQUET",), ("tmp/2022-01-02.parquet",),
         ("2022-01-03.parquet.part",), ("2022-01-03.parquet",)], "object_name string")
    days = sorted(r["day"].isoformat() for r in daily_files(objects).collect())
    assert days == ["2022-01-01", "2022-01-03"]


def test_stage_days_ignore_other_names(spark):
    outputs = spark.createDataFrame(
        [("cleaning", "2022-01-01.parquet"), ("cleaning", "_SUCCESS"),
         ("cleaning", "2022-13-01.parquet"), ("merge", "flights.csv")],
        "stage string, object_name string")
    assert [(r["stage"], r["day"].isoformat()) for r in stage_days(outputs).collect()] == \
        [("cleaning", "2022-01-01")]
