"""Fare model: every row is scored, and held-out searches are priced better than by route medians."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelroute.plans import fare_model
from reelroute.sources.files import read_table


def test_every_row_gets_a_fare(spark, sf0001):
    raw = read_table(spark, sf0001, "itineraries")
    predictions = fare_model.fare_prediction(raw, max_iter=2)
    assert predictions.count() == raw.count()
    assert predictions.where(F.col("predicted_fare").isNull()).count() == 0


def test_held_out_error_beats_route_medians(spark, sf001):
    raw = read_table(spark, sf001, "itineraries")
    error = fare_model.fare_prediction_error(raw).first()
    assert error.train_rows + error.held_out_rows == raw.where("totalFare is not null and not isnan(totalFare)").count()
    assert error.held_out_rows > 0 and error.model_mae < 0.8 * error.baseline_mae


def test_any_number_of_airports(spark, sf001):
    raw = read_table(spark, sf001, "itineraries")
    many = raw.withColumn("startingAirport", F.concat(F.lit("A"), F.pmod(F.xxhash64("legId", "totalFare"), F.lit(1000))))
    error = fare_model.fare_prediction_error(many).first()
    assert many.select("startingAirport").distinct().count() > 300
    assert error.model_mae < error.baseline_mae
