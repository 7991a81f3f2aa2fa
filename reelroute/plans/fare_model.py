"""Total-fare prediction from route, dates, flags and legs with a distributed tree ensemble.

The later searches are held out: a model that will price new searches is judged on searches made
after those it has learned from. Airports, carriers and cabins enter as numbers learned from the
training rows, the mean fares of their rows, so there may be any number of them. A gradient-boosted
regression tree model (Spark MLlib) is fitted on these and on the itinerary's own numbers. Means and
model work on the logarithm of the fare, so that a few very dear tickets don't raise every guess.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelroute.functions.lists import count_elements
from reelroute.functions.parse import days_between, duration_seconds, to_bool
from reelroute.operators import quality as q
from reelroute.operators.quantiles import quantile_table
from reelroute.operators.relational import attach
from reelroute.session import stored
from reelroute.sources.files import read_table

TRAINING_SHARE = 0.8  # of the distinct search dates, from the first on
ROUTE = ("origin", "destination")
#: Keys whose mean training fare is a feature, by the feature's name.
LEARNED: Mapping[str, tuple[str, ...]] = {
    "route_fare": ROUTE,
    "route_carrier_fare": (*ROUTE, "carrier"),
    "carrier_fare": ("carrier",),
    "cabin_fare": ("cabin",),
}
#: Rows at the overall mean that every key starts with, so that rare keys stay near it.
PRIOR_ROWS = 20
NUMERIC = (
    "lead_days", "flight_dow", "flight_month", "legs", "duration", "distance", "seats",
    "basic_economy", "refundable", "nonstop", "duration_missing", "distance_missing",
)


def _flag_value(flag: Column) -> Column:
    return F.when(flag, F.lit(1.0)).when(~flag, F.lit(0.0)).otherwise(F.lit(-1.0))


def last_training_date(raw: DataFrame) -> Column:
    """The search date up to which rows train: number ceil(0.8 m) of the m distinct dates, in order.

    The distinct dates of a calendar are few, however many itineraries there are.
    """
    priced = raw.where(q.numeric(raw, "totalFare").isNotNull())
    dates = F.array_sort(F.collect_set(q.date_value(raw, "searchDate")))
    return priced.agg(F.get(dates, F.ceil(F.size(dates) * TRAINING_SHARE).cast("int") - 1)).scalar()


def fare_features(raw: DataFrame) -> DataFrame:
    """One row per itinerary: id, label, hold-out mark, the keys of LEARNED and numeric features."""
    search = q.date_value(raw, "searchDate")
    flight = q.date_value(raw, "flightDate")
    duration = duration_seconds(F.col("travelDuration"))
    distance = q.numeric(raw, "totalTravelDistance")
    seats = q.numeric(raw, "seatsRemaining")
    return raw.select(
        F.col("legId").alias("leg_id"),
        q.numeric(raw, "totalFare").alias("total_fare"),
        F.log1p(F.greatest(q.numeric(raw, "totalFare"), F.lit(0.0))).alias("log_fare"),
        F.coalesce(search > last_training_date(raw), F.lit(False)).alias("held_out"),
        F.coalesce(F.col("startingAirport"), F.lit("")).alias("origin"),
        F.coalesce(F.col("destinationAirport"), F.lit("")).alias("destination"),
        F.coalesce(F.col("segmentsCabinCode"), F.lit("")).alias("cabin"),
        F.coalesce(F.col("segmentsAirlineCode"), F.lit("")).alias("carrier"),
        F.coalesce(days_between(search, flight).cast("double"), F.lit(-1.0)).alias("lead_days"),
        F.coalesce(F.dayofweek(flight).cast("double"), F.lit(0.0)).alias("flight_dow"),
        F.coalesce(F.month(flight).cast("double"), F.lit(0.0)).alias("flight_month"),
        count_elements(F.col("segmentsAirlineCode")).cast("double").alias("legs"),
        F.coalesce(duration, F.lit(0.0)).alias("duration"),
        F.coalesce(distance, F.lit(0.0)).alias("distance"),
        F.coalesce(seats, F.lit(-1.0)).alias("seats"),
        _flag_value(to_bool(F.col("isBasicEconomy"))).alias("basic_economy"),
        _flag_value(to_bool(F.col("isRefundable"))).alias("refundable"),
        _flag_value(to_bool(F.col("isNonStop"))).alias("nonstop"),
        duration.isNull().cast("double").alias("duration_missing"),
        distance.isNull().cast("double").alias("distance_missing"),
    )


def training_rows(features: DataFrame) -> DataFrame:
    return features.where(~F.col("held_out") & F.col("total_fare").isNotNull())


def with_learned_fares(features: DataFrame) -> DataFrame:
    """The features with the mean logarithmic training fare of each row's keys, drawn towards the overall mean.

    Keys without training rows get the overall mean.
    """
    train = training_rows(features)
    overall = train.agg(F.avg("log_fare")).first()[0] or 0.0
    out = features
    for name, keys in LEARNED.items():
        mean = (F.sum("log_fare") + PRIOR_ROWS * overall) / (F.count(F.lit(1)) + PRIOR_ROWS)
        out = attach(out, train.groupBy(*keys).agg(mean.alias(name)), keys).fillna(overall, [name])
    return out


def fare_pipeline(max_iter: int = 12, max_depth: int = 5, seed: int = 7) -> Pipeline:
    """Assemble the features and boost regression trees on the fare."""
    assembler = VectorAssembler(inputCols=[*LEARNED, *NUMERIC], outputCol="features")
    gbt = GBTRegressor(
        featuresCol="features", labelCol="log_fare", predictionCol="predicted_log",
        maxIter=max_iter, maxDepth=max_depth, maxBins=64, seed=seed,
    )
    return Pipeline(stages=[assembler, gbt])


def fit_fare_model(features: DataFrame, **params) -> PipelineModel:
    """Fit on the training rows that have a fare (an eager, distributed fit)."""
    return fare_pipeline(**params).fit(training_rows(features))


def fare_prediction(raw: DataFrame, **params) -> DataFrame:
    """Every itinerary with its actual fare, the model's prediction and the hold-out mark."""
    features = stored(with_learned_fares(fare_features(raw)), "fare_features")
    scored = fit_fare_model(features, **params).transform(features)
    fare = F.expm1("predicted_log").alias("predicted_fare")
    return scored.select("leg_id", "origin", "destination", "total_fare", fare, "held_out")


def fare_prediction_error(raw: DataFrame, **params) -> DataFrame:
    """Mean absolute error on held-out itineraries with a fare, next to that of the route's median fare.

    A route without training rows is guessed at the median of all of them. One row with the numbers
    of rows; the errors are NULL when nothing is held out.
    """
    known = fare_prediction(raw.where(q.numeric(raw, "totalFare").isNotNull()), **params)
    train = training_rows(known)
    medians = quantile_table(train, F.col("total_fare"), [0.5], ["guess"], by=ROUTE)
    overall = quantile_table(train, F.col("total_fare"), [0.5], ["guess"]).scalar()
    guessed = attach(known, medians, ROUTE).withColumn("guess", F.coalesce("guess", overall))
    error = lambda guess: F.avg(F.when(F.col("held_out"), F.abs(F.col(guess) - F.col("total_fare"))))
    return guessed.agg(
        F.count_if(~F.col("held_out")).alias("train_rows"),
        F.count_if("held_out").alias("held_out_rows"),
        error("guess").alias("baseline_mae"),
        error("predicted_fare").alias("model_mae"),
    )


def fare_prediction_job(spark: SparkSession, tables: str) -> DataFrame:
    return fare_prediction(read_table(spark, tables, "itineraries"))


def fare_prediction_error_job(spark: SparkSession, tables: str) -> DataFrame:
    return fare_prediction_error(read_table(spark, tables, "itineraries"))
