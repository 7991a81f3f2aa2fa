"""Gaps in the distance, duration and nonstop flag of itineraries, filled from their flight legs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelroute.functions.lists import count_elements, elements
from reelroute.functions.parse import to_number
from reelroute.operators import quality as q
from reelroute.operators.quantiles import quantile_table
from reelroute.operators.relational import attach
from reelroute.plans.flight_insights import WHOLE_NUMBER, flight_legs
from reelroute.plans.flights import load_itineraries
from reelroute.plans.flights_sql import SEGMENT_COLUMNS, TYPED_COLUMNS, legs
from reelroute.sources.files import read_table

#: The columns that may be filled, in the order in which ``filled`` names them.
FILLED = ("duration_seconds", "is_non_stop", "total_travel_distance")
STRETCH = ("departure_airport", "arrival_airport")


def _at(name: str, position: Column) -> Column:
    """The element of a packed list at a position from 0, NULL where the list is shorter or empty."""
    return F.when(F.col(name) != "", F.get(elements(F.col(name)), position))


def _epoch(name: str, position: Column) -> Column:
    text = _at(name, position)
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("bigint"))


def usual_distances(raw: DataFrame) -> DataFrame:
    """The median distance of the legs between each pair of airports, in flight direction."""
    known = flight_legs(raw).where("distance is not null and departure_airport is not null and arrival_airport is not null")
    return quantile_table(known, F.col("distance"), [0.5], ["usual"], by=STRETCH)


def repair_itineraries(raw: DataFrame) -> DataFrame:
    """The typed itineraries with gaps filled from their legs, and the names of the ``filled`` columns.

    A missing distance becomes the sum of the leg distances; a leg without one counts with the median of
    its pair of airports, and if there is none, the gap stays. A missing duration is the time from the first
    departure to the last arrival, unless that is negative, and a missing nonstop flag follows from the number
    of legs. Values that are present stay, whatever the legs say, and so do rows without legs.

    Medians are looked up once for each distinct list of legs without a distance, not for each itinerary, so
    whole itineraries meet only a short table.
    """
    n_legs = F.greatest(*[count_elements(F.col(name)) for name in q.SEGMENT_COLS])
    leg = lambda at: F.struct(
        _at("segmentsDepartureAirportCode", at).alias(STRETCH[0]),
        _at("segmentsArrivalAirportCode", at).alias(STRETCH[1]),
        to_number(_at("segmentsDistance", at)).alias("distance"),
    )
    gap = q.numeric(raw, "totalTravelDistance").isNull() & (n_legs > 0)
    rows = load_itineraries(
        raw,
        n_legs.alias("_legs"),
        F.when(gap, F.transform(F.sequence(F.lit(0), n_legs - 1), leg)).alias("_distances"),
        F.try_subtract(_epoch("segmentsArrivalTimeEpochSeconds", n_legs - 1), _epoch("segmentsDepartureTimeEpochSeconds", F.lit(0))).alias("_flown"),
    )
    unmeasured = F.filter("_distances", lambda one: one["distance"].isNull())
    rows = rows.withColumn("_unmeasured", F.when(F.size(unmeasured) > 0, F.transform(unmeasured, lambda one: one.dropFields("distance"))))
    measured = F.aggregate("_distances", F.lit(0.0), lambda total, one: total + F.coalesce(one["distance"], F.lit(0.0)))

    lists = rows.where("_unmeasured is not null").select("_unmeasured").distinct()
    found = lists.select("_unmeasured", F.inline("_unmeasured")).join(usual_distances(raw), list(STRETCH))
    estimates = found.groupBy("_unmeasured").agg(F.sum("usual").alias("_estimate"), F.count("usual").alias("_found"))
    told = attach(rows, estimates.where(F.col("_found") == F.size("_unmeasured")).drop("_found"), ["_unmeasured"])

    from_legs = {
        "duration_seconds": F.when((F.col("_legs") > 0) & (F.col("_flown") >= 0), F.col("_flown").cast("double")),
        "is_non_stop": F.when(F.col("_legs") > 0, F.col("_legs") == 1),
        "total_travel_distance": measured + F.when(F.col("_unmeasured").isNull(), F.lit(0.0)).otherwise(F.col("_estimate")),
    }
    filled = [F.when(F.col(name).isNull() & from_legs[name].isNotNull(), F.lit(name)) for name in FILLED]
    typed = [name for name in rows.columns if not name.startswith("_")]
    columns = [F.coalesce(name, from_legs[name]).alias(name) if name in from_legs else F.col(name) for name in typed]
    return told.select(*columns, F.array_compact(F.array(*filled)).alias("filled"))


def write_repaired_itineraries(repaired: DataFrame, path: str) -> None:
    """The repaired table as Parquet."""
    repaired.write.parquet(path)


_ITEM = "CASE WHEN {0} <> '' THEN string_split({0}, '||')[{1}] END"
_EPOCH = f"CASE WHEN regexp_full_match({_ITEM}, '[+-]?[0-9]+') THEN TRY_CAST({_ITEM} AS BIGINT) END"

REPAIR_ITINERARIES_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER () AS row_no, greatest({', '.join(map(legs, SEGMENT_COLUMNS))}) AS n_legs FROM itineraries
), legs AS (
    SELECT row_no, {_ITEM.format('segmentsDepartureAirportCode', 'leg_no')} AS origin,
        {_ITEM.format('segmentsArrivalAirportCode', 'leg_no')} AS target, TRY_CAST({_ITEM.format('segmentsDistance', 'leg_no')} AS DOUBLE) AS far
    FROM (SELECT *, unnest(range(1, n_legs + 1)) AS leg_no FROM numbered)
), usual AS (
    SELECT origin, target, median(far) AS usual FROM legs WHERE NOT isnan(far) GROUP BY ALL
), measured AS (
    SELECT row_no, CASE WHEN count(coalesce(far, usual)) = count(*) THEN sum(coalesce(far, usual)) END AS far
    FROM legs LEFT JOIN usual USING (origin, target) GROUP BY row_no
), typed AS (
    SELECT {TYPED_COLUMNS}, row_no, n_legs,
        {_EPOCH.format('segmentsArrivalTimeEpochSeconds', 'n_legs')} - {_EPOCH.format('segmentsDepartureTimeEpochSeconds', '1')} AS flown
    FROM numbered
), gaps AS (
    SELECT typed.*, CASE WHEN flown >= 0 THEN CAST(flown AS DOUBLE) END AS new_duration,
        CASE WHEN n_legs > 0 THEN n_legs = 1 END AS new_non_stop, far AS new_distance
    FROM typed LEFT JOIN measured USING (row_no)
)
SELECT * EXCLUDE (row_no, n_legs, flown, new_duration, new_non_stop, new_distance) REPLACE (
        coalesce(duration_seconds, new_duration) AS duration_seconds, coalesce(is_non_stop, new_non_stop) AS is_non_stop,
        coalesce(total_travel_distance, new_distance) AS total_travel_distance),
    list_filter([
        CASE WHEN duration_seconds IS NULL AND new_duration IS NOT NULL THEN 'duration_seconds' END,
        CASE WHEN is_non_stop IS NULL AND new_non_stop IS NOT NULL THEN 'is_non_stop' END,
        CASE WHEN total_travel_distance IS NULL AND new_distance IS NOT NULL THEN 'total_travel_distance' END
    ], lambda name: name IS NOT NULL) AS filled
FROM gaps"""


def repair_itineraries_job(spark: SparkSession, tables: str) -> DataFrame:
    return repair_itineraries(read_table(spark, tables, "itineraries"))
