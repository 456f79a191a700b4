"""Which days a resumed stage computes.

A stage keeps one output partition per day. A resumed run computes every input day
that has no output yet, and redoes the newest existing day in case the previous run
stopped while writing it. The cleaning stage never writes its newest input day: that
file is only look-ahead for the day before.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pending(input_days: list[date], existing_days: set[date] | list[date]) -> list[date]:
    """Input days other than the existing ones, the newest existing day excepted."""
    existing = set(existing_days)
    done = existing - {max(existing)} if existing else set()
    return sorted(d for d in set(input_days) if d not in done)


def written_clean_days(input_days: list[date], existing_days, hold_back_last: bool = True) -> list[date]:
    """Pending cleaning days that are actually written (the newest input day is look-ahead only)."""
    days = pending(input_days, existing_days)
    if hold_back_last and input_days:
        days = [d for d in days if d != max(input_days)]
    return days


def stage_input_days(sources: DataFrame, outputs: DataFrame) -> DataFrame:
    """(stage, day, done) for every input day of the cleaning and the feature stage.

    ``sources`` has the distinct ``day`` of the daily files, ``outputs`` the distinct
    (stage, day) stored so far. Features are computed from the cleaned days. Days stored
    before the newest one of their stage are done.
    """
    cleaned = outputs.where(F.col("stage") == "cleaning")
    inputs = sources.select(F.lit("cleaning").alias("stage"), "day").union(
        cleaned.select(F.lit("aggregate_tracks").alias("stage"), "day"))
    newest = outputs.groupBy("stage").agg(F.max("day").alias("newest"))
    done = outputs.join(newest, "stage").where("day < newest").select("stage", "day", F.lit(True).alias("done"))
    return inputs.join(done, ["stage", "day"], "left").withColumn("done", F.coalesce("done", F.lit(False)))


def partition_counts(sources: DataFrame, outputs: DataFrame) -> DataFrame:
    """Per stage: input days found, skipped as done, and pending; see ``stage_input_days``."""
    stages = sources.sparkSession.range(1).select(F.explode(F.array(F.lit("cleaning"), F.lit("aggregate_tracks"))).alias("stage"))
    return stages.join(stage_input_days(sources, outputs), "stage", "left").groupBy("stage").agg(
        F.count("day").alias("days_found"), F.count_if("done").alias("days_skipped"),
        F.count_if(~F.col("done")).alias("days_pending"))


def pending_days(sources: DataFrame, outputs: DataFrame) -> DataFrame:
    """(stage, day, written) for every day a resumed run of each stage computes."""
    newest = F.max("day").over(Window.partitionBy("stage"))
    look_ahead = (F.col("stage") == "cleaning") & (F.col("day") == F.col("newest"))
    return stage_input_days(sources, outputs).withColumn("newest", newest).where(~F.col("done")).select(
        "stage", "day", (~look_ahead).alias("written"))
