"""Delay prediction using additive models over a flight's carrier, airports, times and distance.

Flights with identical features and label are pre-aggregated into one row weighted by their count,
so the optimizer iterates over the aggregated rows instead of all flights. Features are hashed, so
codes unseen during training need no special handling.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    dayofweek,
    floor,
    lit,
    month,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
)

from aeromart.functions.columns import all_of
from aeromart.functions.dates import hour_from_hhmm
from aeromart.operators.cleanse import drop_rows_with_nulls
from aeromart.plans.flights import CODES, LATE_MINUTES, read_flights
from aeromart.sources.scratch import materialize_and_measure, scratch_path

# Flights on or after this date are scored; earlier flights are used for training.
SCORING_START_DATE = date(2024, 7, 1)
VALID_DELAY_RANGE = (-120, 1440)

NUM_HASH_FEATURES = 2**15
# L2 regularization strength, on the scale of each model's loss. It mainly affects rare airports
# and has less effect as traffic grows.
LATENESS_SHRINKAGE, EN_ROUTE_SHRINKAGE = 25.0, 4.0
# Train until the relative loss improvement falls below tol, with effectively no iteration limit.
CONVERGENCE_PARAMS = {"tol": 1e-5, "maxIter": 2**31 - 1}


@dataclass(frozen=True)
class DelayModel:
    """A fitted model. Predicts ``constant`` if training had fewer than two distinct labels."""

    slots: Column
    constant: float = 0.0
    encoder: CountVectorizerModel | None = None
    fitted: LogisticRegressionModel | LinearRegressionModel | None = None

    def predict(self, flights: DataFrame, output_col: str) -> DataFrame:
        """Add a column with the predicted value, or the predicted probability for a 0/1 label."""
        if self.fitted is None:
            return flights.withColumn(output_col, lit(self.constant))
        encoded = self.encoder.transform(flights.withColumn("slots", self.slots))
        scored = self.fitted.transform(encoded)
        if isinstance(self.fitted, LogisticRegressionModel):
            return scored.select(
                *flights.columns, vector_to_array("probability")[1].alias(output_col)
            )
        return scored.select(*flights.columns, col("prediction").alias(output_col))


def _hash_features(categories: Mapping[str, Column]) -> Column:
    """Hash each feature value to a bucket, bounding the dimensions regardless of cardinality."""
    features = {code: col(code) for code in CODES} | dict(categories)
    hashes = [
        xxhash64(lit(name), value.cast("string")) for name, value in features.items()
    ]
    return array(
        *[pmod(value, lit(NUM_HASH_FEATURES)).cast("string") for value in hashes]
    )


def _fit(
    train_df: DataFrame,
    categories: Mapping[str, Column],
    label: Column,
    estimator: LogisticRegression | LinearRegression,
    shrinkage: float,
) -> DelayModel:
    buckets = _hash_features(categories)
    weighted = train_df.groupBy(
        buckets.alias("slots"), label.cast("double").alias("label")
    ).agg(count("*").alias("weight"))
    weighted, (total_weight, min_label, max_label) = materialize_and_measure(
        weighted,
        "training-cells",
        struct(F.sum("weight"), F.min("label"), F.max("label")),
    )
    if min_label == max_label:
        return DelayModel(buckets, constant=min_label or 0.0)
    # Encode only the buckets in use, because each dimension adds time to every iteration.
    encoder = CountVectorizer(
        inputCol="slots", outputCol="features", vocabSize=NUM_HASH_FEATURES
    )
    encoder = encoder.fit(weighted)
    fitted = estimator.setParams(
        weightCol="weight",
        regParam=shrinkage / total_weight,
        standardization=False,
        **CONVERGENCE_PARAMS
    ).fit(encoder.transform(weighted))
    # Save and reload the model to drop its training summary, which can't be serialized to tasks.
    path = scratch_path(train_df.sparkSession, "delay-model")
    fitted.save(path)
    return DelayModel(buckets, encoder=encoder, fitted=fitted.load(path))


def _clamp(value: Column, low: int, high: int) -> Column:
    return when(value < low, low).when(value > high, high).otherwise(value)


def fit_late_arrival(train_df: DataFrame) -> DelayModel:
    """Fit a logistic regression for ``is_late`` on features known before departure."""
    dep_minute = hour_from_hhmm("dep_time").cast("bigint") * 60 + col("dep_time") % 100
    scheduled_minute = pmod(dep_minute - col("dep_delay"), lit(24 * 60))
    categories = {
        "month": month("flight_date"),
        "weekday": dayofweek("flight_date"),
        "part_of_day": floor(scheduled_minute / 120),
    }
    return _fit(
        train_df, categories, col("is_late"), LogisticRegression(), LATENESS_SHRINKAGE
    )


def fit_en_route_delay(train_df: DataFrame) -> DelayModel:
    """Fit a linear regression for the minutes lost or gained between departure and arrival.

    Huber loss limits the influence of outliers without modifying any labels.
    """
    categories = {
        "distance_band": floor(_clamp(col("distance_miles"), -1, 5000) / 200),
        # Bands widen with the delay, because long delays are rare.
        "delay_band": floor(sqrt(_clamp(col("dep_delay"), -16, 240) + 16)),
    }
    en_route = col("arr_delay") - col("dep_delay")
    return _fit(
        train_df,
        categories,
        en_route,
        LinearRegression(loss="huber"),
        EN_ROUTE_SHRINKAGE,
    )


def _split_by_date(flights: DataFrame) -> tuple[DataFrame, DataFrame]:
    flown = flights.filter(col("cancelled") == 0)
    is_training = col("flight_date") < SCORING_START_DATE
    return flown.filter(is_training), flown.filter(~is_training)


def late_arrival_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent flight's late-arrival probability from pre-departure features."""
    arrived = drop_rows_with_nulls(read_flights(spark, data_dir), ["arr_delay"])
    is_late = (col("arr_delay") >= LATE_MINUTES).cast("int")
    train_df, scoring_df = _split_by_date(arrived.withColumn("is_late", is_late))
    scored = fit_late_arrival(train_df).predict(scoring_df, "late_probability")
    return scored.select("flight_id", "is_late", "late_probability")


def arrival_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent flight's arrival delay given its departure delay."""
    delay_cols = ["dep_delay", "arr_delay"]
    is_valid = all_of(col(column).between(*VALID_DELAY_RANGE) for column in delay_cols)
    train_df, scoring_df = _split_by_date(
        read_flights(spark, data_dir).filter(is_valid)
    )
    scored = fit_en_route_delay(train_df).predict(scoring_df, "en_route")
    predicted = col("dep_delay") + col("en_route")
    return scored.select("flight_id", *delay_cols, predicted.alias("predicted_delay"))
