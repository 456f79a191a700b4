"""Document fingerprints: the k smallest hashes of a text's word shingles.

A sketch is an array of distinct 64-bit hashes in ascending order. The sketch of a union is
the k smallest hashes of both sketches, so sketches of parts merge into that of the whole,
and shares of common hashes estimate resemblance and containment. Only built-in column
functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

K = 256
SHINGLE_WORDS = 5


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def sketch(text: Column, k: int = K, width: int = SHINGLE_WORDS) -> Column:
    """Sketch of a text's ``width``-word shingles.

    A text of fewer words has its whole word sequence as one shingle; null, empty and blank
    texts have the empty sketch.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    shingles = lambda w: F.when(F.size(w) >= width, F.transform(
        F.sequence(F.lit(0), F.size(w) - width), lambda i: F.xxhash64(*[F.get(w, i + n) for n in range(width)]))
    ).when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(F.array().cast("array<bigint>"))
    return F.slice(F.sort_array(F.array_distinct(_with(words, shingles))), 1, k)


def merge(a: Column, b: Column, k: int = K) -> Column:
    """Sketch of the union of two shingle sets."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated Jaccard similarity; 1 for two empty sketches, 0 if just one is empty."""
    shared = lambda both: F.size(F.array_intersect(both, F.array_intersect(a, b))) / F.size(both)
    return F.when(a == b, 1.0).otherwise(_with(merge(a, b, k), shared))


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the first text's shingles that the second has too; null if it has none."""
    both = merge(a, b, k)
    inside = F.size(F.array_intersect(both, a))
    return F.when(inside > 0, F.size(F.array_intersect(both, F.array_intersect(a, b))) / inside)


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    span = F.element_at(a, -1).cast("double") + 2.0 ** 63
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) * 2.0 ** 64 / span)


def as_text(a: Column) -> Column:
    """A sketch as a string, equal for equal sketches."""
    return F.base64(F.unhex(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")))


def compare_with_next(docs: DataFrame, edit, rows_per_range: int = 2000, max_ranges: int = 50_000) -> DataFrame:
    """Compare every text with an edited form of it and with the next document's text.

    ``docs`` has ``doc_id`` and ``text`` (null: empty). The next document is the one with the
    next smaller id (null is smallest, equal ids follow the order of their texts); the last
    is followed by the first. ``edit(text, next_text)`` gives the edited text. Returns
    doc_id, text, edited, and the sketches ``sketch``, ``edited_sketch``, ``next_sketch``.

    Ids are cut into ranges of equal width, about ``rows_per_range`` documents each. Texts
    move once, to their range; the only further rows are the first documents of the ranges,
    whose ids are broadcast (``max_ranges`` at most).
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    low, high, rows = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    low, high = low or 0, high or 0
    width = -(-(high - low + 1) // max(1, min(max_ranges, rows // rows_per_range)))
    ranged = docs.withColumn("part", F.coalesce(F.floor((F.col("doc_id") - F.lit(low)) / F.lit(width)), F.lit(-1)))
    in_part = Window.partitionBy("part").orderBy(F.col("doc_id").desc_nulls_last(), "text")

    tops = ranged.groupBy("part").agg(F.max("doc_id").alias("top"))
    order = Window.orderBy(F.col("part").desc())
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    follows = tops.select(F.col("top"), F.coalesce(F.lag("part").over(order), F.last("part").over(every)).alias("after"))
    heads = (ranged.join(F.broadcast(follows), F.col("doc_id").eqNullSafe(F.col("top")))
             .groupBy("after").agg(F.min("text").alias("head_text"))
             .select(F.col("after").alias("part"), "head_text", sketch(F.col("head_text")).alias("head_sketch")))
    edited = (ranged.withColumn("next_text", F.lead("text").over(in_part)).join(heads, "part", "left")
              .withColumn("edited", edit(F.col("text"), F.coalesce("next_text", "head_text")))
              .select("part", "doc_id", "text", "edited", "head_sketch",
                      sketch(F.col("text")).alias("sketch"), sketch(F.col("edited")).alias("edited_sketch")))
    return edited.select("doc_id", "text", "edited", "sketch", "edited_sketch",
                         F.coalesce(F.lead("sketch").over(in_part), F.col("head_sketch")).alias("next_sketch"))
