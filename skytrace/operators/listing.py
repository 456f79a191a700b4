"""Object listings: the landing bucket and the stage output folders as tables.

Listings are small (one row per file), but they are still handled as DataFrames so the
same code serves a listing read from a manifest table and one built by Spark's
``binaryFile`` source (``list_files``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytrace.functions.columns import (DAILY_FILE_PATTERN, strict_day_from_file_name,
                                        try_day_from_file_name)


def list_files(spark: SparkSession, uri: str, recursive: bool = True) -> DataFrame:
    """Listing of a folder or bucket through any Hadoop file system: path, size, modification time.

    Only file metadata is returned; contents are not read.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", recursive).load(uri)
                 .select("path", F.col("length").alias("size_bytes"),
                         F.col("modificationTime").alias("last_modified")))


def latest_versions(objects: DataFrame) -> DataFrame:
    """One row per object name: the version with the latest modification time, and the version count."""
    newest = F.max_by(F.struct("size_bytes", "last_modified", "etag"), "last_modified")
    return (objects.groupBy("object_name")
                   .agg(newest.alias("_v"), F.count(F.lit(1)).alias("versions"))
                   .select("object_name", "_v.size_bytes", "_v.last_modified", "_v.etag", "versions"))


def new_objects(objects: DataFrame, present_names: DataFrame) -> DataFrame:
    """Objects whose exact name is not yet present; a present name is never fetched again."""
    latest = latest_versions(objects).select("object_name", "size_bytes", "last_modified")
    return latest.join(present_names.select("object_name").distinct(), "object_name", "left_anti")


def daily_files(objects: DataFrame, name: str = "object_name") -> DataFrame:
    """Top-level daily point files (``yyyy-MM-dd.parquet``, case-sensitive) with their day.

    A top-level ``.parquet`` name whose prefix is not a date makes the job fail.
    """
    top = (objects.where(~F.col(name).contains("/") & F.col(name).endswith(".parquet"))
                  .select(name).distinct())
    return top.withColumn("day", strict_day_from_file_name(name))


def discover_partitions(objects: DataFrame, name: str = "object_name") -> DataFrame:
    """Daily files with their day, the next later day and their position in day order.

    The windows run over the listing, one row per file.
    """
    files = daily_files(objects, name)
    following = files.select("day").distinct().withColumn("next_day", F.lead("day").over(Window.orderBy("day")))
    return files.join(following, "day").select(
        name, "day", "next_day", F.row_number().over(Window.orderBy("day", name)).cast("int").alias("position"))


def stage_days(outputs: DataFrame) -> DataFrame:
    """(stage, day) for every stored object named ``yyyy-MM-dd.parquet``; other names are ignored."""
    return (outputs.where(F.col("object_name").rlike(DAILY_FILE_PATTERN))
                   .select("stage", try_day_from_file_name("object_name").alias("day"))
                   .where(F.col("day").isNotNull())
                   .distinct())


def latest_output_day(outputs: DataFrame) -> DataFrame:
    """Newest stored day of each stage, the one a resumed run redoes."""
    return stage_days(outputs).groupBy("stage").agg(F.max("day").alias("latest_day"))
