"""Text quality from preferences between documents (Bradley-Terry model).

Every pair of a good and a bad labelled document says that the first is preferred. Logistic
loss on the difference of their features gives weights under which a document's score is
the log-odds of winning such comparisons. A quantile of the scores separates the documents
to keep from the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from skytrace.llm.quality_rules import STOP_WORDS
from skytrace.llm.workers import start_work
from skytrace.sources.tables import new_run_dir

_STOP = frozenset(STOP_WORDS)
KEEP_FROM = 0.3
#: Labelled documents whose scores agree to this part of a unit are compared with others together.
GROUPS_PER_UNIT = 8


def features(text: str | None) -> list[float]:
    """Shares that describe how a text is written, whatever its topic and language."""
    text = text or ""
    words = text.split()
    n, chars = max(1, len(words)), max(1, len(text))
    lines = [line for line in text.split("\n") if line.strip()]
    lowered = text.lower().split()
    return [
        np.log1p(len(words)),
        sum(map(text.count, "#*$%&")) / n,
        text.count("|") / n,
        text.count("!") / n,
        sum(map(str.isupper, words)) / n,
        sum(map(_STOP.__contains__, lowered)) / n,
        sum(map(eq, words, words[1:])) / n,
        1 - len(set(zip(words, words[1:], words[2:]))) / max(1, len(words) - 2),
        min(20.0, chars / n),
        1 - len(set(lines)) / max(1, len(lines)),
        len(lines) / n,
        sum(map(text.count, ".,;:?")) / n,
        sum(map(str.isdigit, words)) / n,
    ]


@F.pandas_udf(ArrayType(DoubleType()))
def text_features(texts: pd.Series) -> pd.Series:
    start_work("quality")
    return texts.map(features)


class QualityModel(NamedTuple):
    """Weights per feature and the score below which documents are rejected."""

    weights: list[float]
    cut: float

    def score(self, of_features: Column) -> Column:
        """Quality between 0 and 1; ``KEEP_FROM`` at the cut."""
        weighted = F.zip_with(F.transform(of_features, lambda x: F.sqrt(F.greatest(x, F.lit(0.0)))),
                              F.array(*[F.lit(w) for w in self.weights]), lambda x, w: x * w)
        margin = F.aggregate(weighted, F.lit(-self.cut), lambda total, x: total + x)
        return 1 / (1 + F.exp(-margin) * (1 / KEEP_FROM - 1))


def fit_preferences(labelled: DataFrame) -> QualityModel:
    """Learn from rows with ``features`` and ``quality`` (1 good, 0 bad), which are read several times.

    Every pair of a good and a bad row counts. The loss of a pair depends on its two scores
    only, so rows of one class with almost equal scores are summed up in every task and enter the
    pairs together; the number of such sums per task has a fixed limit. The cut is the score quantile at
    the bad rows' share. Without rows of both kinds nothing can be preferred: all documents then
    score alike and are kept.
    """
    size = len(features(""))
    roots = [F.sqrt(F.greatest(F.col("features")[i], F.lit(0.0))).alias(f"x{i}") for i in range(size)]
    x, names = labelled.select("quality", *roots), [f"x{i}" for i in range(size)]
    of_all = x.agg(F.count_if(F.col("quality") == 1), F.count_if(F.col("quality") == 0), *[F.avg(n) for n in names], *[F.stddev_pop(n) for n in names]).first()
    good, bad = of_all[:2]
    if not good or not bad:
        return QualityModel([0.0] * size, -1.0)
    mean, scale = np.array(of_all[2:2 + size]), np.array(of_all[2 + size:]) + 1e-3
    score = lambda of: sum((F.col(n) * float(w) for n, w in zip(names, of)), F.lit(0.0))

    def summed(weights: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        """Of bad and good rows, by group: their number, mean score, and sums of features and of their products."""
        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = {}
            for batch in batches:
                of = (batch[names].to_numpy() - mean) / scale
                group = np.rint(np.clip(of @ weights, -30, 30) * GROUPS_PER_UNIT).astype(int) * 2 + batch["quality"].to_numpy()
                for key in np.unique(group):
                    rows = of[group == key]
                    sums = np.concatenate([[len(rows)], rows.sum(axis=0), (rows.T @ rows).ravel()])
                    total[int(key)] = total.get(int(key), 0) + sums
            yield pd.DataFrame({"quality": [key % 2 for key in total], "sums": [sums.tolist() for sums in total.values()]})

        parts = x.mapInPandas(add, "quality int, sums array<double>").toPandas()
        found = []
        for quality in (0, 1):
            table = np.stack(parts["sums"][parts["quality"] == quality].to_list())
            number, first = table[:, 0], table[:, 1:1 + size]
            found.append((number, first @ weights / number, first, table[:, 1 + size:].reshape(-1, size, size)))
        return found

    weights = np.zeros(size)
    for _ in range(30):
        (n_bad, s_bad, x_bad, xx_bad), (n_good, s_good, x_good, xx_good) = summed(weights)
        lost = 1 / (1 + np.exp(np.clip(s_good[:, None] - s_bad, -30, 30)))
        slope = ((lost @ n_bad) @ x_good - (n_good @ lost) @ x_bad) / (good * bad) - 1e-3 * weights
        near = lost * (1 - lost)
        mixed = x_good.T @ near @ x_bad
        curve = (np.tensordot(near @ n_bad, xx_good, 1) + np.tensordot(n_good @ near, xx_bad, 1) - mixed - mixed.T) / (good * bad)
        step = np.linalg.solve(curve + 1e-3 * np.eye(size), slope)
        weights += step
        if np.abs(step).max() < 1e-3:
            break
    weights /= scale
    return QualityModel(weights.tolist(), _between_ranks(x.select(score(weights).alias("score")), bad))


def _between_ranks(scores: DataFrame, rank: int) -> float:
    """Mean of the scores at ``rank`` and the next one, counted from 1; only scores near them are put in order."""
    step = F.floor(F.col("score") * 256)
    counts = sorted(map(tuple, scores.groupBy(step.alias("step")).count().collect()))
    upto = np.cumsum([n for _, n in counts])
    low, high = (int(np.searchsorted(upto, r)) for r in (rank, rank + 1))
    before = int(upto[low - 1]) if low else 0
    near = scores.where(step.between(counts[low][0], counts[high][0]))
    return near.agg(F.percentile("score", F.lit((rank - before - 0.5) / (int(upto[high]) - before - 1)))).first()[0]


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Model learnt from all labelled documents; ``labels`` has doc_id and quality (null ignored).

    ``docs`` has doc_id and text, or ``features`` measured before. Repeated labels of a
    document count as its lowest one, and of documents with one id one is taken.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "labelled")
    known = (labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id")
             .agg(F.min("quality").alias("quality")))
    measured = docs.select("doc_id", F.col("features") if "features" in docs.columns else text_features("text").alias("features"))
    (measured.join(known, "doc_id").groupBy("doc_id", "quality").agg(F.min("features").alias("features"))
     .select("quality", "features").write.parquet(folder))
    return fit_preferences(spark.read.parquet(folder))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose text scores ``KEEP_FROM`` or more, with all their columns."""
    return docs.where(learn_quality(docs, labels).score(text_features("text")) >= KEEP_FROM)
