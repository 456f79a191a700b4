"""Order-dependent steps along a track, split so that no single task holds a whole track.

A track (one flight, or one flight on one day) can be arbitrarily long: a surveillance
mission can hold a large share of all reports. A window partitioned by the track key
alone would put that whole track into one task. Instead every report carries a time
bucket (operators see ``_bucket``), windows run per (track, bucket), and the steps
that cross a bucket boundary are recovered from a small per-bucket table: the first
timestamp of a bucket minus the last timestamp of the previous non-empty bucket of the
same track. The result is exact, and the only shuffle of report rows is the one on
(track key, bucket), which later joins on the same columns reuse.

The same idea handles "file order", where rows are numbered by their position in the
daily files: positions are split into fixed-size chunks instead of time buckets.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrace.functions.columns import NULL_BUCKET, epoch_seconds, minute_bucket
from skytrace.schema import DEFAULT_BUCKET_MINUTES, DEFAULT_BUCKET_ROWS

BUCKET = "_bucket"

#: Reports that a task sorts at a time where whole reports or their values are put in order.
TASK_ROWS = 250_000


def spread(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Deal rows out by ``keys`` over as many tasks as ``n_rows`` rows need.

    Reports take up little room in a shuffle, but many times more in memory. Partitions sized
    by their shuffled bytes would therefore need more memory the more reports there are.
    """
    return rows.repartition(max(1, -(-n_rows // TASK_ROWS)), *keys)


def with_bucket(rows: DataFrame, ts: str = "timestamp",
                bucket_minutes: int = DEFAULT_BUCKET_MINUTES, key: str | None = None,
                hot_track_rows: int | None = None,
                bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Add the time bucket column used to split tracks; a no-op if it is present.

    Buckets are ``bucket_minutes`` wide. With ``key`` and ``hot_track_rows``, a track
    (rows sharing ``key``) with more than ``hot_track_rows`` rows gets buckets narrow
    enough to hold about ``bucket_rows`` rows each on average, down to one second, so
    even a track holding a large share of all rows is spread over many tasks. The table
    of such tracks has at most (all rows / hot_track_rows) entries, a bound that makes
    broadcasting it safe; it is joined without moving the rows.
    """
    if BUCKET in rows.columns:
        return rows
    if key is None or hot_track_rows is None:
        return rows.withColumn(BUCKET, minute_bucket(ts, bucket_minutes))
    hot = (rows.where(F.col(ts).isNotNull()).groupBy(key)
               .agg(F.count(F.lit(1)).alias("_n"), F.min(ts).alias("_t0"), F.max(ts).alias("_t1"))
               .where(F.col("_n") > F.lit(hot_track_rows)))
    span = epoch_seconds("_t1") - epoch_seconds("_t0") + F.lit(1)
    dense = F.floor(span * F.lit(bucket_rows) / F.col("_n")).cast("long")
    width = F.least(F.lit(bucket_minutes * 60).cast("long"), F.greatest(F.lit(1).cast("long"), dense))
    widths = hot.select(key, width.alias("_width"))
    fine = F.coalesce(F.floor(epoch_seconds(ts) / F.col("_width")).cast("long"),
                      F.lit(NULL_BUCKET).cast("long"))
    return (rows.join(F.broadcast(widths), key, "left")
                .withColumn(BUCKET, F.when(F.col("_width").isNull(), minute_bucket(ts, bucket_minutes))
                                     .otherwise(fine))
                .drop("_width"))


def step_stats_by_bucket(rows: DataFrame, keys: list[str], ts: str = "timestamp",
                         counted: str = "true") -> DataFrame:
    """Per (track, bucket): first and last timestamp, row counts and the largest step.

    ``_max_step`` is the largest time difference between consecutive timestamped rows of
    the track, in time order, that ends inside this bucket, including the step from the
    previous bucket with a timestamp. Null timestamps sort first and never form a step.
    ``_rows`` counts the rows for which the SQL condition ``counted`` holds.
    """
    w = Window.partitionBy(*keys, BUCKET).orderBy(F.col(ts).asc_nulls_first())
    stepped = rows.select(*keys, BUCKET, F.col(ts).alias("_ts"),
                          (F.col(ts) - F.lag(ts).over(w)).alias("_step"), F.expr(counted).alias("_counted"))
    chunks = stepped.groupBy(*keys, BUCKET).agg(
        F.min("_ts").alias("_first"),
        F.max("_ts").alias("_last"),
        F.max("_step").alias("_inner"),
        F.count_if("_counted").alias("_rows"),
        F.count("_ts").alias("_timed"),
    )
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return (chunks
            .withColumn("_edge", F.col("_first") - F.last("_last", ignorenulls=True).over(before))
            .withColumn("_max_step", F.greatest("_inner", "_edge")))


def track_step_stats(rows: DataFrame, keys: list[str], ts: str = "timestamp",
                     counted: str = "true") -> DataFrame:
    """Per track: number of (``counted``) rows, of timestamped rows, and the largest consecutive step.

    The largest step is null for a track with fewer than two timestamped rows and
    zero when all its timestamps are equal.
    """
    chunks = step_stats_by_bucket(with_bucket(rows, ts), keys, ts, counted)
    return chunks.groupBy(*keys).agg(
        F.sum("_rows").alias("rows"),
        F.sum("_timed").alias("timed_rows"),
        F.max("_max_step").alias("max_step"),
        F.min("_first").alias("first_timestamp"),
    )


def drop_gapped(rows: DataFrame, keys: list[str], max_gap: timedelta,
                ts: str = "timestamp") -> DataFrame:
    """Keep all rows of the tracks whose consecutive timestamps are never more than max_gap apart.

    Exactly max_gap passes. The comparison is between day-time intervals, so it is exact
    to the microsecond.
    """
    # Each bucket has one verdict, so an inner join keeps rows as they are. Spark would move a semi
    # join ahead of the dealing out of the rows and shuffle them once more.
    rows = with_bucket(rows, ts)
    chunks = step_stats_by_bucket(rows, keys, ts)
    verdict = (chunks
               .withColumn("_track_step", F.max("_max_step").over(Window.partitionBy(*keys)))
               .where(F.col("_track_step").isNull() | (F.col("_track_step") <= F.lit(max_gap)))
               .select(*keys, BUCKET))
    return rows.join(verdict, [*keys, BUCKET]).select(rows.columns)


def with_previous_timestamp(rows: DataFrame, keys: list[str], ts: str = "timestamp",
                            out: str = "previous_timestamp",
                            tie_break: tuple[str, ...] = ()) -> DataFrame:
    """Add the timestamp of the previous row of the same track in time order (nulls first).

    Null for the first row of a track and for rows that follow a row without a
    timestamp. Rows with equal timestamps may come in any order, which does not change
    the value; ``tie_break`` columns make the order, and so the row each value lands
    on, deterministic.
    """
    rows = with_bucket(rows, ts)
    w = Window.partitionBy(*keys, BUCKET).orderBy(F.col(ts).asc_nulls_first(), *tie_break)
    inner = (rows.withColumn("_prev_in", F.lag(ts).over(w))
                 .withColumn("_rn", F.row_number().over(w)))
    edges = (rows.groupBy(*keys, BUCKET).agg(F.max(ts).alias("_last"))
                 .withColumn("_prev_edge",
                             F.lag("_last").over(Window.partitionBy(*keys).orderBy(BUCKET)))
                 .select(*keys, BUCKET, "_prev_edge"))
    return (inner.join(edges, [*keys, BUCKET], "left")
                 .withColumn(out, F.when(F.col("_rn") == 1, F.col("_prev_edge"))
                                   .otherwise(F.col("_prev_in")))
                 .drop("_prev_in", "_rn", "_prev_edge"))


def adjacent_row_flags(rows: DataFrame, group: list[str], position: list[str], key: str,
                       max_gap: timedelta, ts: str = "timestamp",
                       chunk_rows: int = 1 << 16) -> DataFrame:
    """(group, key) pairs where a row directly follows a row of the same key more than max_gap earlier.

    Rows of each group are numbered by ``position`` (for daily files: source day, then
    row number in the file); only directly adjacent rows are compared, so rows of other
    keys in between hide a gap, exactly as a scan over the physical file does. Rows
    without a timestamp never flag. The last position column is split into chunks of
    ``chunk_rows`` so that one group never has to fit in one task.
    """
    *outer, last = position
    chunk = F.floor(F.col(last) / F.lit(chunk_rows)).cast("long")
    part = [*group, *outer, "_chunk"]
    r = rows.select(*group, *outer, F.col(last), F.col(key), F.col(ts)).withColumn("_chunk", chunk)
    w = Window.partitionBy(*part).orderBy(last)
    far = (F.col(ts) - F.col("_pt")) > F.lit(max_gap)
    inner = (r.withColumn("_pk", F.lag(key).over(w))
              .withColumn("_pt", F.lag(ts).over(w))
              .where((F.col(key) == F.col("_pk")) & far)
              .select(*group, key))
    ends = r.groupBy(*part).agg(
        F.min_by(F.struct(F.col(key).alias("k"), F.col(ts).alias("t")), F.col(last)).alias("_head"),
        F.max_by(F.struct(F.col(key).alias("k"), F.col(ts).alias("t")), F.col(last)).alias("_tail"),
    )
    wg = Window.partitionBy(*group).orderBy(*outer, "_chunk")
    edge = (ends.withColumn("_prev", F.lag("_tail").over(wg))
                .where((F.col("_head.k") == F.col("_prev.k"))
                       & ((F.col("_head.t") - F.col("_prev.t")) > F.lit(max_gap)))
                .select(*group, F.col("_head.k").alias(key)))
    return inner.unionByName(edge).distinct()

