"""Mixing document sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents. A document finishes at the virtual time
(words of its source up to and including it) / (the source's target), so at any moment all
sources have delivered the same share of their targets. Taking documents in the order of
their finish times until the total budget is used gives the mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges of virtual time in which finish times are summed to find the cut at the budget.
TIME_STEPS = 1 << 14


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), budget_share: float = 1.0,
                   max_passes: int = 3) -> DataFrame:
    """Words to take from each source: adds ``target`` and ``budget`` (all targets' sum or more).

    ``sizes`` has one row per ``source`` with its ``source_size``. Sources in code-point
    order, null last, weigh ``weights`` in turn and share ``budget_share`` of all words. No
    target exceeds ``max_passes`` times the source's size; the excess goes to the others by
    weight. In order of capacity per weight, a source is full if its share of what the
    sources before it leave would overfill it.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy("_fill", F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    target = F.when(F.col("_full"), F.col("_capacity")).otherwise(F.col("_weight") * F.col("_level"))
    return (sizes.withColumn("_weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
            .withColumn("_capacity", F.col("source_size") * float(max_passes))
            .withColumn("_fill", F.col("_capacity") / F.col("_weight"))
            .withColumn("budget", F.sum("source_size").over(everything) * float(budget_share))
            .withColumn("_share", (F.col("budget") - F.coalesce(F.sum("_capacity").over(before), F.lit(0.0)))
                        / F.sum("_weight").over(onward))
            .withColumn("_full", F.col("_fill") <= F.col("_share"))
            .withColumn("_level", F.max(F.when(~F.col("_full"), F.col("_share"))).over(everything))
            .select(*sizes.columns, target.alias("target"), "budget"))


def mix_sources(docs: DataFrame, size: Column, weights: Sequence[float] = (5, 2, 1), budget_share: float = 1.0,
                max_passes: int = 3, seed: int = 17, slots: int = 4096) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs ``source`` and, to shuffle by, ``doc_id``. Adds size, source_size, target,
    copies and finish (the virtual time at which the first copy is through); columns of those
    names are replaced, all others pass through. A source short of its target is read again,
    up to ``max_passes`` times. Documents stay whole, so a source misses its target by less
    than one document. A document without words takes nothing from the budget and counts as
    taken once. Repeated rows are separate documents; reruns give the same counts.

    The shuffled position of a document comes from ``slots`` hash ranges per source: their
    sums are added up first, then the sizes inside each range, so no source has to pass
    through one task. The cut at the budget is found from sums per range of virtual time.
    """
    added = ("size", "source_size", "target", "copies", "finish")
    queued = (docs.drop(*added).withColumn("size", F.coalesce(size, F.lit(0)).cast("bigint"))
              .withColumn("_queue", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
              .withColumn("_order", F.xxhash64(F.lit(seed), "doc_id", "size"))
              .withColumn("_slot", F.pmod("_order", F.lit(slots))))
    narrow = queued.select("source", "_queue", "_slot", "_order", "doc_id", "size")
    per_slot = narrow.groupBy("_queue", "source", "_slot").agg(F.sum("size").alias("_words"))
    targets = source_targets(per_slot.groupBy("_queue", "source").agg(F.sum("_words").alias("source_size")),
                             weights, budget_share, max_passes)
    earlier = Window.partitionBy("_queue").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (per_slot.select("_queue", "_slot", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_start"))
              .join(targets.drop("source"), "_queue"))
    within = (Window.partitionBy("_queue", "_slot").orderBy("_order", "size", "doc_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))

    def placed(rows: DataFrame) -> DataFrame:
        return (rows.withColumn("_inside", F.sum("size").over(within)).join(starts, ["_queue", "_slot"])
                .withColumn("finish", F.when(F.col("target") > 0, (F.col("_start") + F.col("_inside")) / F.col("target"))))

    lap = F.col("source_size") / F.col("target")
    passes = [F.col("finish") + lap * k for k in range(max_passes)]
    per_step = (placed(narrow).select("size", "budget", F.explode(F.array(*passes)).alias("_time")).where("_time <= 2")
                .groupBy(F.ceil(F.col("_time") * TIME_STEPS).alias("_step"))
                .agg(F.sum("size").alias("_words"), F.max("budget").alias("budget")))
    # At time 1 the targets are met and the budget holds; whole documents may leave room beyond.
    cut = (per_step.withColumn("_total", F.sum("_words").over(Window.orderBy("_step"))).where("_total <= budget")
           .agg(F.greatest(F.lit(1.0), F.max("_step") / TIME_STEPS).alias("_cut")))
    taken = sum((F.when(time <= F.col("_cut"), 1).otherwise(0) for time in passes), F.lit(0))
    copies = F.when(F.col("size") == 0, 1).otherwise(taken)
    return (placed(queued).crossJoin(F.broadcast(cut)).withColumn("copies", copies.cast("int"))
            .select(*[c for c in docs.columns if c not in added], *added))


def mixed_rows(mixed: DataFrame) -> DataFrame:
    """The mix itself: every document as often as taken, in the order of finish times."""
    passes = F.explode(F.transform(F.array_repeat(F.lit(0), F.col("copies")), lambda _, k: k))
    lap = F.col("source_size") / F.col("target")
    return (mixed.withColumn("_pass", passes)
            .withColumn("finish", F.coalesce(F.col("finish") + lap * F.col("_pass"), F.lit(0.0)))
            .repartitionByRange("finish", "doc_id").sortWithinPartitions("finish", "doc_id").drop("_pass"))
