"""Reading the input tables of a dataset folder and writing day-partitioned tables.

A dataset folder holds one Parquet table per name: ``track_points``, ``flight_list``,
``landed_objects`` and ``stage_outputs``. Readers check the columns the operators need
and pass any other column through.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from skytrace.functions.columns import day_from_file_name
from skytrace.schema import FLIGHT_LIST_SCHEMA, REQUIRED_POINT_TYPES, require_columns


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position reports, checked for the columns the cleaning and feature stages need."""
    return require_columns(read_table(spark, data_dir, "track_points"),
                           REQUIRED_POINT_TYPES, "track_points")


def read_daily_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position reports plus ``source_date``, the day of the file each report arrived in."""
    pts = read_points(spark, data_dir)
    return pts.withColumn("source_date", day_from_file_name("source_file"))


def read_daily_folder(spark: SparkSession, folder: str, cast_key: bool = False) -> DataFrame:
    """Position reports of a folder of daily files named ``yyyy-MM-dd.parquet``.

    Adds ``source_file`` and ``source_row``, the position of the report in its file counted
    from 1, also where Spark splits a large file over several tasks. Other kinds of files and
    files in subfolders are ignored. With ``cast_key`` a ``flight_id`` of another type is
    converted to a 64-bit integer (any other text fails the job), otherwise it is refused.
    """
    files = spark.read.option("pathGlobFilter", "*.parquet").parquet(folder)
    points = files.withColumns({"source_file": F.col("_metadata.file_name"),
                                "source_row": F.col("_metadata.row_index") + 1})
    if cast_key:
        points = points.withColumn("flight_id", F.col("flight_id").cast("bigint"))
    return require_columns(points, REQUIRED_POINT_TYPES, "daily files")


def read_flight_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flight list; ``flight_id`` must be a 64-bit key and ``tow`` a double."""
    fl = read_table(spark, data_dir, "flight_list")
    return require_columns(fl, {"flight_id": FLIGHT_LIST_SCHEMA["flight_id"].dataType,
                                "tow": FLIGHT_LIST_SCHEMA["tow"].dataType}, "flight_list")


def work_root(spark: SparkSession) -> str:
    """Shared folder for intermediate and output tables of a run.

    Taken from ``spark.checkpoint.dir`` (the folder the cluster shares between
    executors). A local session without that setting gets a fresh temporary folder,
    which is then recorded as its checkpoint directory; a cluster session must set it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not re.match(r"local(\[|$)", master):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="skytrace-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the work root for one run of one job."""
    root = work_root(spark).rstrip("/")
    return f"{root}/skytrace-{label}-{uuid.uuid4().hex[:12]}"


def write_days(df: DataFrame, path: str, days: list[date], day_col: str = "track_date",
               replace_all: bool = False) -> None:
    """Write all rows of ``df``, partitioned by ``day_col``, and every day of ``days``.

    With ``replace_all`` every stored day is discarded first (static overwrite); otherwise
    only the days that ``df`` holds and those in ``days`` are replaced (dynamic overwrite).
    A day in ``days`` for which ``df`` has no rows is written as an empty partition: it
    reads back as an existing, empty day and keeps no stale rows. Which days the rows hold
    is observed while they are written.
    """
    spark = df.sparkSession
    seen = Observation()
    mode = "static" if replace_all else "dynamic"
    (df.observe(seen, F.collect_set(day_col).alias("days")).hint("rebalance", day_col)
       .write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(day_col).parquet(path))
    nothing = spark.createDataFrame([], df.drop(day_col).schema).coalesce(1)

    def write_empty(day: date) -> None:
        nothing.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{day_col}={day.isoformat()}")

    with ThreadPoolExecutor(8) as pool:  # one short job per empty day, several at a time
        list(pool.map(write_empty, sorted(set(days) - set(seen.get.get("days") or ()))))


def stored_days(spark: SparkSession, path: str, day_col: str = "track_date") -> set[date]:
    """Days present as partitions of a stored table, empty ones included.

    Lists the files without opening them; one row per day reaches the driver.
    """
    try:
        files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
        return {r[0] for r in files.select(F.col(day_col).cast("date")).distinct().collect()}
    except AnalysisException:
        return set()


def read_days(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a day-partitioned table written by ``write_days``.

    ``schema`` names the columns to read, the day column included. A table written without
    any row or day holds no file to take it from, so it can only be read with a schema.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)
