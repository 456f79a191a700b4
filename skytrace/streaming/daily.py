"""Daily point files as a stream.

Files land in a folder, one daily file (or folder of part files) at a time. A file
stream picks up each new file once; the checkpoint records which files were taken, so
a stopped job resumes where it left off and a rerun without new files adds nothing.

* ``ingest_points``: every report lands once in a raw table partitioned by
  ``source_date`` (file sink with its own commit log: exactly once across restarts).
* ``clean_as_days_finish``: each micro-batch lands its reports (raw table partitioned
  by source day and batch). Once all files present are in, every departure day whose next
  day's file has arrived and that has not been emitted yet is cleaned, with the batch
  operators over the landed table. A day is emitted once.
  ``with_features`` also aggregates the newly emitted days and appends their labelled
  rows to the dataset.

Writes inside a micro-batch replace whole folders named after the batch or the day, so
a batch replayed after a failure rewrites the same folders and duplicates nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrace.functions.columns import day_from_file_name
from skytrace.operators.features import aggregate_tracks
from skytrace.operators.merge import flight_list_columns, labelled_flights
from skytrace.plans.pipeline import CleaningOptions, clean_pending_points, emitted_days
from skytrace.schema import FEATURE_COLUMNS
from skytrace.sources.tables import stored_days, write_days


def read_points_stream(spark: SparkSession, landing_dir: str, schema: T.StructType,
                       files_per_batch: int = 1) -> DataFrame:
    """Stream of reports from the daily files landing in ``landing_dir``, oldest first.

    Files are found at any depth (a daily file may be a folder of part files); the
    reports carry their own ``source_file``.
    """
    return (spark.readStream.schema(schema)
                 .option("maxFilesPerTrigger", files_per_batch)
                 .option("latestFirst", "false")
                 .option("recursiveFileLookup", "true")
                 .parquet(landing_dir))


def ingest_points(spark: SparkSession, landing_dir: str, schema: T.StructType, raw_path: str,
                  checkpoint: str, files_per_batch: int = 8) -> None:
    """Land every report of every new file once in ``raw_path``, partitioned by source_date.

    Runs until the files present now are taken, then stops (``availableNow``).
    """
    stream = read_points_stream(spark, landing_dir, schema, files_per_batch)
    query = (stream.withColumn("source_date", day_from_file_name("source_file"))
                   .writeStream.format("parquet")
                   .option("checkpointLocation", checkpoint)
                   .partitionBy("source_date")
                   .trigger(availableNow=True)
                   .start(raw_path))
    query.awaitTermination()


def _land_batch(batch: DataFrame, batch_id: int, raw_path: str) -> None:
    """Append a micro-batch to the raw table, partitioned by (source_date, batch).

    Only the (day, batch) partitions of this batch are replaced, so replaying a batch
    after a failure rewrites the same folders instead of adding rows twice.
    """
    (batch.withColumn("source_date", day_from_file_name("source_file"))
          .withColumn("batch", F.lit(batch_id).cast("long"))
          .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
          .partitionBy("source_date", "batch").parquet(raw_path))


def clean_as_days_finish(spark: SparkSession, landing_dir: str, schema: T.StructType,
                         work_dir: str, checkpoint: str, *, flights: DataFrame | None = None,
                         options: CleaningOptions = CleaningOptions(),
                         files_per_batch: int = 8) -> None:
    """Clean departure days as soon as their next day's file has arrived.

    Tables under ``work_dir``: ``raw`` (landed reports, one folder per micro-batch),
    ``clean`` (by track_date). With ``flights`` also ``features`` (by track_date) and
    ``dataset`` (labelled rows, one folder per emitted day).
    """
    raw_path, clean_path = f"{work_dir}/raw", f"{work_dir}/clean"
    features_path, dataset_path = f"{work_dir}/features", f"{work_dir}/dataset"

    query = (read_points_stream(spark, landing_dir, schema, files_per_batch)
             .writeStream.foreachBatch(lambda batch, batch_id: _land_batch(batch, batch_id, raw_path))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()

    # All files present are in now, so no day is judged by some of its part files. Each
    # table knows its own missing days: a run stopped between two tables is made up for.
    days = sorted(stored_days(spark, raw_path, "source_date"))
    finished = emitted_days(days, options.hold_back_last)
    missing = lambda path, wanted: sorted(set(wanted) - stored_days(spark, path))
    if new_days := missing(clean_path, finished):
        points = spark.read.parquet(raw_path).select(*schema.names, "source_date")
        clean = clean_pending_points(points, days, new_days, options).select(*schema.names, "track_date")
        write_days(clean, clean_path, new_days)
    if flights is None:
        return
    for source, target, derive in ((clean_path, features_path, aggregate_tracks),
                                   (features_path, dataset_path, lambda rows: labelled_rows_by_day(rows, flights))):
        if new_days := missing(target, stored_days(spark, source)):
            write_days(derive(spark.read.parquet(source).where(F.col("track_date").isin(new_days))), target, new_days)


def labelled_rows_by_day(features: DataFrame, flights: DataFrame) -> DataFrame:
    """Labelled dataset rows plus the track_date they belong to, for per-day folders."""
    feats = features.select("track_date", "flight_id", *FEATURE_COLUMNS)
    fl, cols = flight_list_columns(labelled_flights(flights), "flight_id", feats)
    return (feats.join(fl, "flight_id", "inner")
                 .select("flight_id", *FEATURE_COLUMNS, *cols, "track_date"))
