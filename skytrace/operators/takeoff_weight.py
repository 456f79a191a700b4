"""Estimated take-off weights.

A linear model of the logarithm of the weight: the aircraft type sets the level; distance,
duration and the way the track was flown, each compared with other flights of the type, move
it. Spark ML fits the model by cross-fitting: flights are dealt into folds by their id, and
the estimates of a fold come from labels of the other folds only. So no estimate depends on a
weight listed for its own flight, and the error over labelled flights tells what to expect of
unlabelled ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.functions.columns import has_value
from skytrace.schema import FEATURE_COLUMNS

MEASURES = (*FEATURE_COLUMNS, "flight_duration", "taxiout_time", "flown_distance")
FOLDS = 5

# Deviations from the type's mean are cut off here, in standard deviations, so that one wrong
# report can't carry an estimate away.
MOST_DEVIATIONS = 4.0


def _finite(c: str) -> Column:
    return has_value(c) & (F.abs(F.col(c)) < float("inf"))


def weight_model_inputs(features: DataFrame, flights: DataFrame) -> DataFrame:
    """One row per pair of a track and a flight-list row with the same key, ready for the model.

    Measures become deviations from the mean of their aircraft type; missing, NaN and infinite
    values count as the mean. ``levels`` has, for each fold, the mean logarithm of the type's
    weights in the other folds (null if they don't hold the type).
    """
    listed = flights.select("flight_id", "aircraft_type", "tow", "flight_duration", "taxiout_time", "flown_distance")
    rows = features.select("flight_id", *FEATURE_COLUMNS).join(listed, "flight_id").withColumns({
        "fold": F.pmod(F.xxhash64("flight_id"), F.lit(FOLDS)).cast("int"),
        "kind": F.coalesce("aircraft_type", F.lit("")),
        "log_tow": F.when(_finite("tow") & (F.col("tow") > 0), F.log("tow")),
        **{c: F.when(_finite(c), F.col(c).cast("double")) for c in MEASURES}})
    usual = rows.groupBy("kind").agg(_levels().alias("levels"),
                                     *[F.avg(c).alias(f"mean_{c}") for c in MEASURES],
                                     *[F.stddev_pop(c).alias(f"sd_{c}") for c in MEASURES])

    def deviation(c: str) -> Column:
        raw = (F.col(c) - F.col(f"mean_{c}")) / F.nullif(F.col(f"sd_{c}"), F.lit(0.0))
        return F.coalesce(F.greatest(F.lit(-MOST_DEVIATIONS), F.least(F.lit(MOST_DEVIATIONS), raw)), F.lit(0.0))

    return rows.join(usual, "kind").select("flight_id", "aircraft_type", "tow", "fold", "log_tow", "levels",
                                           *[deviation(c).alias(c) for c in MEASURES])


def _levels() -> Column:
    """For each fold, the mean logarithm of the weights in the other folds."""
    return F.array(*[F.avg(F.when(F.col("fold") != fold, F.col("log_tow"))) for fold in range(FOLDS)])


def predict_takeoff_weight(inputs: DataFrame, flights: DataFrame) -> DataFrame:
    """Estimated weight of every row: flight_id, aircraft_type, tow (as listed) and predicted_tow in kg.

    ``inputs`` come from ``weight_model_inputs`` and are best a stored table, as every fold's
    model reads them again. The estimate is finite and above 0, whatever else is missing.
    Where the other folds hold no label to learn from, another flight's weight is taken as it
    is; only without any other labelled flight is the estimate null.
    """
    rows = VectorAssembler(inputCols=list(MEASURES), outputCol="measures").transform(inputs)
    overall = inputs.agg(_levels()).first()[0]
    regression = LinearRegression(featuresCol="measures", labelCol="from_level", predictionCol="moved",
                                  regParam=0.001, solver="normal")
    parts = []
    for fold, level_of_all in enumerate(overall):
        # Levels are those of this fold for all rows: its own labels stay out of the model, too.
        levelled = rows.withColumn("level", F.coalesce(F.col("levels")[fold], F.lit(level_of_all).cast("double")))
        own = levelled.where(F.col("fold") == fold)
        if level_of_all is None:
            parts.append(own.withColumn("moved", F.lit(0.0)))
        else:
            others = levelled.where((F.col("fold") != fold) & F.col("log_tow").isNotNull())
            model = regression.fit(others.withColumn("from_level", F.col("log_tow") - F.col("level")))
            parts.append(model.transform(own))
    weight = F.coalesce(F.exp(F.col("level") + F.col("moved")), _another_known_weight(flights))
    return reduce(DataFrame.unionByName, parts).select("flight_id", "aircraft_type", "tow", weight.alias("predicted_tow"))


def _another_known_weight(flights: DataFrame) -> Column:
    """For each flight, the mean listed weight of the labelled flight with the lowest id, itself excepted."""
    known = flights.where(_finite("tow")).groupBy("flight_id").agg(F.avg("tow").alias("tow"))
    weight = F.lit(None).cast("double")
    for other in reversed(known.orderBy("flight_id").limit(2).collect()):
        weight = F.when(F.col("flight_id") != other["flight_id"], F.lit(max(other["tow"], 1.0))).otherwise(weight)
    return weight
