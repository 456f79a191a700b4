"""All stages in dependency order: download, cleaning, features, merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.plans.pipeline import run_cleaning, run_features, run_merge
from skytrace.schema import FEATURE_SCHEMA, clean_schema
from skytrace.sources.objects import land_contents
from skytrace.sources.tables import (new_run_dir, read_days, read_flight_list, read_points,
                                     read_table)


def _summary(stage: str, df: DataFrame, day_col: str | None) -> DataFrame:
    days = F.count_distinct(day_col) if day_col else F.lit(None).cast("long")
    return df.agg(F.lit(stage).alias("stage"), F.count(F.lit(1)).alias("rows"),
                  days.alias("days"))


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four stages in the order of their dependencies and summarize what each wrote.

    1. download: the objects of the landing bucket that the raw folder lacks, newest
       version each, stored as files and checked;
    2. cleaning: a full rebuild of the clean table by track_date;
    3. features: a full rebuild of the feature table by track_date;
    4. merge: the labelled dataset as one CSV with header.

    Returns one row per stage: rows written and distinct days written.
    """
    base = new_run_dir(spark, "all-stages")
    present = (read_table(spark, data_dir, "stage_outputs")
               .where(F.col("stage") == "get_data").select("object_name"))
    landed = land_contents(read_table(spark, data_dir, "object_contents"), present, f"{base}/raw")

    points = read_points(spark, data_dir)
    run_cleaning(points, f"{base}/clean", restart=True)
    run_features(spark, f"{base}/clean", f"{base}/features", restart=True)
    dataset = run_merge(spark, f"{base}/features", read_flight_list(spark, data_dir),
                        f"{base}/dataset.csv")

    return (_summary("get_data", landed, None)
            .unionByName(_summary("cleaning", read_days(spark, f"{base}/clean", clean_schema(points)), "track_date"))
            .unionByName(_summary("aggregate_tracks", read_days(spark, f"{base}/features", FEATURE_SCHEMA), "track_date"))
            .unionByName(_summary("merge_datasets", dataset, None)))
