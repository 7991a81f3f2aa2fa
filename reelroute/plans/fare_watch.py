"""Jobs that watch fares: price drops between searches, and trips on two separately bought tickets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelroute.functions.lists import count_elements
from reelroute.operators import quality as q
from reelroute.plans.flight_insights import WHOLE_NUMBER
from reelroute.plans.flights import MARKET
from reelroute.sources.files import read_table

#: Hours that a traveller needs, and is willing to wait, between two separate tickets.
MIN_HOURS, MAX_HOURS = 1, 24
DEPARTURE = ("origin", "destination", "flight_date")


def _priced(raw: DataFrame, *more: Column) -> DataFrame:
    """Search and flight dates, both airports and the fare of rows that have them, searched before the flight."""
    day = lambda name: q.date_value(raw, name).cast("date")
    rows = raw.select(
        day("searchDate").alias("search_date"), F.col(MARKET[0]).alias("origin"), F.col(MARKET[1]).alias("destination"),
        day("flightDate").alias("flight_date"), q.numeric(raw, "totalFare").alias("fare"), *more,
    )
    return rows.where("fare is not null and origin is not null and destination is not null and search_date <= flight_date")


def fare_drops(raw: DataFrame) -> DataFrame:
    """The search dates whose lowest fare for a route and flight date is below that of all earlier ones.

    Fares are reduced to one per search date first, so a departure's window holds its search dates alone.
    """
    lows = _priced(raw).groupBy(*DEPARTURE, "search_date").agg(F.min("fare").alias("fare"))
    earlier = Window.partitionBy(*DEPARTURE).orderBy("search_date").rowsBetween(Window.unboundedPreceding, -1)
    known = lows.withColumn("previous_low", F.min("fare").over(earlier)).where("fare < previous_low")
    return known.select(*DEPARTURE, "search_date", "fare", "previous_low", (F.col("previous_low") - F.col("fare")).alias("drop"))


def separate_tickets(raw: DataFrame, min_hours: float = MIN_HOURS, max_hours: float = MAX_HOURS) -> DataFrame:
    """The cheapest pair of nonstop tickets for each trip that two of them make possible.

    The second ticket starts where the first one ends, min_hours to max_hours later, and doesn't lead
    back. ``listed_fare`` is the lowest fare of the listed itineraries for the same trip. Fares are first
    reduced to the lowest of each flight, and flights meet by airport and by stretches of time as long as
    the wait may be, not by airport alone.
    """
    whole = lambda name: F.when(F.col(name).rlike(WHOLE_NUMBER), F.col(name).try_cast("bigint"))
    legs = F.greatest(*[count_elements(F.col(name)) for name in q.SEGMENT_COLS])
    priced = _priced(
        raw, legs.alias("legs"), whole("segmentsDepartureTimeEpochSeconds").alias("departs"), whole("segmentsArrivalTimeEpochSeconds").alias("arrives")
    )
    flight = ["search_date", "origin", "destination", "flight_date", "departs", "arrives"]
    flights = priced.where("legs = 1 and departs is not null and arrives is not null").groupBy(*flight).agg(F.min("fare").alias("fare"))
    stretch = max(1, int(3600 * (max_hours - min_hours)))
    ready = F.col("arrives") + int(3600 * min_hours)
    part = F.floor(ready / stretch)
    first = flights.select(
        "search_date", "origin", F.col("destination").alias("via"), "flight_date", "arrives", "fare", F.explode(F.array(part, part + 1)).alias("part")
    )
    departs = F.floor(F.col("departs") / stretch)
    onward = flights.select("search_date", F.col("origin").alias("via"), departs.alias("part"), "destination", "departs", F.col("fare").alias("second_fare"))
    wait = F.col("departs") - F.col("arrives")
    pairs = first.join(onward, ["search_date", "via", "part"]).where((F.col("destination") != F.col("origin")) & wait.between(3600 * min_hours, 3600 * max_hours))
    trip = ["search_date", "origin", "destination", "flight_date"]
    best = pairs.groupBy(*trip).agg(F.min(F.struct(F.round(F.col("fare") + F.col("second_fare"), 2).alias("pair_fare"), "via")).alias("best"))
    listed = priced.groupBy(*trip).agg(F.min("fare").alias("listed_fare"))
    told = best.join(listed, trip, "left").select(*trip, "best.via", "best.pair_fare", "listed_fare")
    return told.withColumn("saving", F.col("listed_fare") - F.col("pair_fare"))


_PRICED = """
WITH priced AS (
    SELECT TRY_CAST(searchDate AS DATE) AS search_date, startingAirport AS origin, destinationAirport AS destination,
        TRY_CAST(flightDate AS DATE) AS flight_date, totalFare AS fare, segmentsDepartureTimeEpochSeconds AS departs,
        segmentsArrivalTimeEpochSeconds AS arrives
    FROM itineraries
    WHERE totalFare IS NOT NULL AND NOT isnan(totalFare) AND destinationAirport IS NOT NULL
        AND TRY_CAST(searchDate AS DATE) <= TRY_CAST(flightDate AS DATE)
)"""

FARE_DROPS_SQL = f"""{_PRICED}, lows AS (
    SELECT origin, destination, flight_date, search_date, min(fare) AS fare FROM priced GROUP BY ALL
), known AS (
    SELECT *, (SELECT min(e.fare) FROM lows e WHERE e.origin = l.origin AND e.destination = l.destination
        AND e.flight_date = l.flight_date AND e.search_date < l.search_date) AS previous_low
    FROM lows l
)
SELECT *, previous_low - fare AS "drop" FROM known WHERE fare < previous_low"""

SEPARATE_TICKETS_SQL = f"""{_PRICED}, tickets AS (
    SELECT *, TRY_CAST(departs AS BIGINT) AS leaves, TRY_CAST(arrives AS BIGINT) AS lands
    FROM priced WHERE regexp_full_match(departs, '[0-9]+') AND regexp_full_match(arrives, '[0-9]+')
), pairs AS (
    SELECT a.search_date, a.origin, b.destination, a.flight_date, a.destination AS via, round(a.fare + b.fare, 2) AS pair_fare
    FROM tickets a JOIN tickets b ON a.search_date = b.search_date AND a.destination = b.origin AND b.destination <> a.origin
        AND b.leaves - a.lands BETWEEN 3600 AND 86400
), best AS (
    SELECT * FROM pairs
    QUALIFY row_number() OVER (PARTITION BY search_date, origin, destination, flight_date ORDER BY pair_fare, via) = 1
), listed AS (
    SELECT search_date, origin, destination, flight_date, min(fare) AS listed_fare FROM priced GROUP BY ALL
)
SELECT search_date, origin, destination, flight_date, via, pair_fare, listed_fare, listed_fare - pair_fare AS saving
FROM best LEFT JOIN listed USING (search_date, origin, destination, flight_date)"""


def fare_drops_job(spark: SparkSession, tables: str) -> DataFrame:
    return fare_drops(read_table(spark, tables, "itineraries"))


def separate_tickets_job(spark: SparkSession, tables: str) -> DataFrame:
    return separate_tickets(read_table(spark, tables, "itineraries"))
