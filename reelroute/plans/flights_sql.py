"""Cross-check SQL (DuckDB dialect) for the flight-fare queries, used to cross-check the Spark plans.

The statements read the raw ``itineraries`` view and restate each parsing rule in SQL: flag
tokens, ``yyyy-MM-dd`` dates, clock durations, packed ``||`` lists and NaN as missing.
"""

from __future__ import annotations

ITINERARY_COLUMNS = (
    "legId", "searchDate", "flightDate", "startingAirport", "destinationAirport", "fareBasisCode",
    "travelDuration", "elapsedDays", "isBasicEconomy", "isRefundable", "isNonStop", "baseFare",
    "totalFare", "seatsRemaining", "totalTravelDistance", "segmentsDepartureTimeEpochSeconds",
    "segmentsDepartureTimeRaw", "segmentsArrivalTimeEpochSeconds", "segmentsArrivalTimeRaw",
    "segmentsArrivalAirportCode", "segmentsDepartureAirportCode", "segmentsAirlineName",
    "segmentsAirlineCode", "segmentsEquipmentDescription", "segmentsDurationInSeconds",
    "segmentsDistance", "segmentsCabinCode",
)
DOUBLE_COLUMNS = ("baseFare", "totalFare", "seatsRemaining", "totalTravelDistance")
SEGMENT_COLUMNS = tuple(c for c in ITINERARY_COLUMNS if c.startswith("segments"))

_NUMBER = r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
_DURATION = r"^ *(?:([0-9]+) days? +)?([0-9]+):([0-5][0-9])(?::([0-5][0-9](?:\.[0-9]+)?))? *$"


def flag(col: str) -> str:
    token = f"lower(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'))"
    return (
        f"(CASE WHEN {token} IN ('1', 'true', 't', 'yes', 'y') THEN true"
        f" WHEN {token} IN ('0', 'false', 'f', 'no', 'n') THEN false END)"
    )


def num(col: str) -> str:
    return f"(CASE WHEN isnan({col}) THEN NULL ELSE CAST({col} AS DOUBLE) END)"


def day(col: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
        f" THEN CAST(try_strptime({col}, '%Y-%m-%d') AS TIMESTAMP) END)"
    )


def legs(col: str) -> str:
    return (
        f"(CASE WHEN {col} IS NULL OR {col} = '' THEN 0"
        f" ELSE CAST((length({col}) - length(replace({col}, '||', ''))) // 2 + 1 AS INTEGER) END)"
    )


def list_total(col: str) -> str:
    element = (
        f"coalesce(CASE WHEN regexp_full_match(e, '{_NUMBER}') THEN TRY_CAST(trim(e) AS DOUBLE) END, 0.0)"
    )
    return f"list_sum(list_transform(string_split({col}, '||'), lambda e: {element}))"


def duration(col: str) -> str:
    def g(i: int) -> str:
        return f"regexp_extract({col}, '{_DURATION}', {i})"

    return (
        f"(CASE WHEN regexp_matches({col}, '{_DURATION}') THEN"
        f" coalesce(TRY_CAST(nullif({g(1)}, '') AS DOUBLE), 0) * 86400"
        f" + CAST({g(2)} AS DOUBLE) * 3600 + CAST({g(3)} AS DOUBLE) * 60"
        f" + coalesce(TRY_CAST(nullif({g(4)}, '') AS DOUBLE), 0) END)"
    )


def lead_days() -> str:
    return f"CAST(floor((epoch({day('flightDate')}) - epoch({day('searchDate')})) / 86400) AS BIGINT)"


def _describe(x: str, prefix: str) -> str:
    return (
        f"CAST(count({x}) AS BIGINT) AS {prefix}n, CAST(avg({x}) AS DOUBLE) AS {prefix}mean,"
        f" CAST(stddev_samp({x}) AS DOUBLE) AS {prefix}stddev, CAST(min({x}) AS DOUBLE) AS {prefix}min,"
        f" CAST(quantile_cont({x}, 0.25) AS DOUBLE) AS {prefix}p25,"
        f" CAST(quantile_cont({x}, 0.5) AS DOUBLE) AS {prefix}p50,"
        f" CAST(quantile_cont({x}, 0.75) AS DOUBLE) AS {prefix}p75, CAST(max({x}) AS DOUBLE) AS {prefix}max"
    )


TYPED_COLUMNS = f"""legId AS leg_id, {day('searchDate')} AS search_date, {day('flightDate')} AS flight_date,
    startingAirport AS starting_airport, destinationAirport AS destination_airport,
    {flag('isBasicEconomy')} AS is_basic_economy, {flag('isRefundable')} AS is_refundable,
    {flag('isNonStop')} AS is_non_stop, {num('baseFare')} AS base_fare, {num('totalFare')} AS total_fare,
    {num('seatsRemaining')} AS seats_remaining, {duration('travelDuration')} AS duration_seconds,
    {num('totalTravelDistance')} AS total_travel_distance, {legs('segmentsAirlineCode')} AS leg_count"""

LOAD_ITINERARIES_SQL = f"SELECT {TYPED_COLUMNS}\nFROM itineraries"

_COUNTS_CTE = """
carrier_counts AS (
    SELECT startingAirport AS origin, destinationAirport AS destination, segmentsAirlineCode AS carrier,
        CAST(count(*) AS BIGINT) AS itinerary_count
    FROM itineraries
    WHERE startingAirport IS NOT NULL AND destinationAirport IS NOT NULL AND segmentsAirlineCode IS NOT NULL
    GROUP BY 1, 2, 3
),
routes AS (
    SELECT origin, destination, CAST(count(*) AS BIGINT) AS carriers,
        CAST(sum(CAST(itinerary_count AS HUGEINT) * itinerary_count) AS DOUBLE)
            / (CAST(sum(itinerary_count) AS DOUBLE) * CAST(sum(itinerary_count) AS DOUBLE)) AS hhi
    FROM carrier_counts GROUP BY 1, 2
),
classed AS (
    SELECT *, CASE WHEN hhi > 0.25 THEN 'Monopoly' WHEN hhi > 0.15 THEN 'Oligopoly'
        WHEN hhi IS NOT NULL THEN 'Competitive' END AS market_type
    FROM routes
)"""

ROUTE_CARRIER_COUNTS_SQL = "WITH" + _COUNTS_CTE + "\nSELECT * FROM carrier_counts"

CARRIER_MARKET_SHARE_SQL = (
    "WITH" + _COUNTS_CTE
    + "\nSELECT *, CAST(itinerary_count AS DOUBLE) / CAST(route_total AS DOUBLE) AS share FROM ("
    "SELECT *, CAST(sum(itinerary_count) OVER (PARTITION BY origin, destination) AS BIGINT) AS route_total"
    " FROM carrier_counts)"
)

MARKET_STRUCTURE_SQL = "WITH" + _COUNTS_CTE + "\nSELECT origin, destination, carriers, hhi, market_type FROM classed"

MARKET_TYPE_DISTRIBUTION_SQL = (
    "WITH" + _COUNTS_CTE
    + "\nSELECT market_type, round_even(100.0 * count(*) / sum(count(*)) OVER () * 100, 0) / 100 AS route_pct"
    " FROM classed GROUP BY market_type ORDER BY route_pct DESC, market_type"
)

ITINERARIES_WITH_MARKET_SQL = (
    "WITH" + _COUNTS_CTE
    + "\nSELECT i.legId, i.startingAirport, i.destinationAirport, i.totalFare, c.hhi, c.market_type"
    " FROM itineraries i LEFT JOIN classed c"
    " ON i.startingAirport = c.origin AND i.destinationAirport = c.destination"
)

DUPLICATE_LEG_CHECK_SQL = """
SELECT CAST(count(*) AS BIGINT) AS row_count,
    CAST(count(DISTINCT legId) + coalesce(max(CASE WHEN legId IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS distinct_legs,
    CAST(count(*) - count(DISTINCT legId) - coalesce(max(CASE WHEN legId IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT)
        AS duplicate_rows
FROM itineraries"""

FARE_CHECK_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE NOT coalesce({num('baseFare')} > 0, false)) AS BIGINT) AS base_not_positive,
    CAST(count(*) FILTER (WHERE NOT coalesce({num('baseFare')} <= {num('totalFare')}, false)) AS BIGINT)
        AS base_above_total
FROM itineraries"""

FLAG_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST(count(*) FILTER (WHERE {flag(c)} IS NULL) AS BIGINT) AS invalid_count"
    " FROM itineraries"
    for c in ("isBasicEconomy", "isRefundable", "isNonStop")
)

SEATS_CHECK_SQL = f"""
SELECT {_describe(num('seatsRemaining'), 'seats_')},
    CAST(count(*) FILTER (WHERE {num('seatsRemaining')} < 0) AS BIGINT) AS negative,
    CAST(count(*) FILTER (WHERE {num('seatsRemaining')} % 1 <> 0) AS BIGINT) AS non_integer
FROM itineraries"""

DATE_CHECK_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE {day('searchDate')} IS NULL) AS BIGINT) AS bad_search_date,
    CAST(count(*) FILTER (WHERE {day('flightDate')} IS NULL) AS BIGINT) AS bad_flight_date,
    CAST(count(*) FILTER (WHERE {day('searchDate')} > {day('flightDate')}) AS BIGINT) AS search_after_flight
FROM itineraries"""

BOOKING_WINDOW_CHECK_SQL = f"""
SELECT {_describe('lead', 'lead_')},
    CAST(count(*) FILTER (WHERE lead < 0) AS BIGINT) AS negative,
    CAST(count(*) FILTER (WHERE lead > 365) AS BIGINT) AS over_365
FROM (SELECT {lead_days()} AS lead FROM itineraries)"""

LEG_COUNT_CHECK_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE hi <> lo) AS BIGINT) AS mismatched_rows,
    CAST(100.0 * count(*) FILTER (WHERE hi <> lo) / nullif(count(*), 0) AS DOUBLE) AS mismatched_pct
FROM (SELECT greatest({', '.join(legs(c) for c in SEGMENT_COLUMNS)}) AS hi,
             least({', '.join(legs(c) for c in SEGMENT_COLUMNS)}) AS lo FROM itineraries)"""

ENDPOINT_CHECK_SQL = """
SELECT CAST(count(*) FILTER (WHERE NOT coalesce(string_split(segmentsDepartureAirportCode, '||')[1] = startingAirport, false))
        AS BIGINT) AS start_mismatch,
    CAST(count(*) FILTER (WHERE NOT coalesce(string_split(segmentsArrivalAirportCode, '||')[-1] = destinationAirport, false))
        AS BIGINT) AS end_mismatch
FROM itineraries"""

NONSTOP_CHECK_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE {flag('isNonStop')} AND {legs('segmentsDepartureTimeRaw')} > 1) AS BIGINT)
    AS contradictions
FROM itineraries"""


def _reconcile_sql(total: str, parts: str) -> str:
    return f"""
SELECT CAST(count(*) FILTER (WHERE t IS NOT NULL AND s IS NOT NULL) AS BIGINT) AS rows_compared,
    CAST(count(*) FILTER (WHERE abs(t - s) > s * 0.1) AS BIGINT) AS violations
FROM (SELECT {total} AS t, {list_total(parts)} AS s FROM itineraries)"""


DURATION_CHECK_SQL = _reconcile_sql(duration("travelDuration"), "segmentsDurationInSeconds")
DISTANCE_CHECK_SQL = _reconcile_sql(num("totalTravelDistance"), "segmentsDistance")


def _median_gap(flag_col: str) -> str:
    fare = num("totalFare")
    return f"""
SELECT CAST(median({fare}) FILTER (WHERE {flag(flag_col)}) AS DOUBLE) AS median_true,
    CAST(median({fare}) FILTER (WHERE NOT {flag(flag_col)}) AS DOUBLE) AS median_false,
    CAST(median({fare}) FILTER (WHERE {flag(flag_col)}) - median({fare}) FILTER (WHERE NOT {flag(flag_col)}) AS DOUBLE)
        AS difference
FROM itineraries"""


REFUNDABLE_UPLIFT_SQL = _median_gap("isRefundable")
NONSTOP_PREMIUM_SQL = _median_gap("isNonStop")

CABIN_LADDER_SQL = f"""
SELECT segmentsCabinCode AS cabin_code, CAST(median({num('totalFare')}) AS DOUBLE) AS median_fare
FROM itineraries WHERE segmentsCabinCode IS NOT NULL
GROUP BY 1 ORDER BY median_fare ASC NULLS LAST, cabin_code"""


def _missing(col: str) -> str:
    cond = f"{col} IS NULL" + (f" OR isnan({col})" if col in DOUBLE_COLUMNS else "")
    return (
        f"SELECT '{col}' AS \"column\", CAST(100.0 * count(*) FILTER (WHERE {cond}) / nullif(count(*), 0) AS DOUBLE)"
        " AS missing_pct FROM itineraries"
    )


MISSINGNESS_SQL = (
    "SELECT * FROM (" + " UNION ALL ".join(_missing(c) for c in ITINERARY_COLUMNS) + ")"
    ' ORDER BY missing_pct DESC NULLS LAST, "column"'
)

TOP_MISSING_COLUMNS_SQL = (
    'SELECT "column", round_even(missing_pct * 100, 0) / 100 AS missing_pct FROM ('
    + MISSINGNESS_SQL + ' LIMIT 15)'
)

PRICE_OUTLIERS_SQL = f"""
WITH fares AS (SELECT {num('totalFare')} AS fare FROM itineraries),
q AS (SELECT quantile_cont(fare, 0.25) AS q1, quantile_cont(fare, 0.75) AS q3 FROM fares),
b AS (SELECT CAST(q1 - (q3 - q1) * 3 AS DOUBLE) AS low, CAST(q3 + (q3 - q1) * 3 AS DOUBLE) AS high FROM q)
SELECT b.low, b.high, CAST((SELECT count(*) FROM fares WHERE fare < b.low OR fare > b.high) AS BIGINT) AS outliers
FROM b"""

DESCRIBE_TOTAL_FARE_SQL = f"SELECT {_describe(num('totalFare'), '')} FROM itineraries"

ROUTE_FARE_SUMMARY_SQL = (
    "WITH" + _COUNTS_CTE
    + f""",
keyed AS (
    SELECT startingAirport AS origin, destinationAirport AS destination, {num('totalFare')} AS fare
    FROM itineraries WHERE startingAirport IS NOT NULL AND destinationAirport IS NOT NULL
),
fares AS (
    SELECT origin, destination, CAST(count(*) AS BIGINT) AS itineraries,
        CAST(quantile_cont(fare, 0.25) AS DOUBLE) AS fare_p25, CAST(quantile_cont(fare, 0.5) AS DOUBLE) AS fare_median,
        CAST(quantile_cont(fare, 0.75) AS DOUBLE) AS fare_p75, CAST(avg(fare) AS DOUBLE) AS fare_mean
    FROM keyed GROUP BY 1, 2
)
SELECT f.origin, f.destination, f.itineraries, c.carriers, c.hhi, c.market_type,
    f.fare_p25, f.fare_median, f.fare_p75, f.fare_mean
FROM fares f LEFT JOIN classed c ON f.origin = c.origin AND f.destination = c.destination"""
)

FARE_BY_MARKET_TYPE_SQL = (
    "WITH" + _COUNTS_CTE
    + f"""
SELECT c.market_type, CAST(count(*) AS BIGINT) AS itineraries,
    CAST(quantile_cont({num('i.totalFare')}, 0.5) AS DOUBLE) AS fare_median,
    CAST(avg({num('i.totalFare')}) AS DOUBLE) AS fare_mean
FROM itineraries i LEFT JOIN classed c ON i.startingAirport = c.origin AND i.destinationAirport = c.destination
GROUP BY c.market_type ORDER BY c.market_type NULLS LAST"""
)

CARRIER_ROUTE_PRESENCE_SQL = (
    "WITH" + _COUNTS_CTE
    + """,
shares AS (
    SELECT *, CAST(itinerary_count AS DOUBLE) / CAST(sum(itinerary_count) OVER (PARTITION BY origin, destination) AS DOUBLE)
        AS share
    FROM carrier_counts
)
SELECT carrier, CAST(count(*) AS BIGINT) AS routes, CAST(sum(itinerary_count) AS BIGINT) AS itineraries,
    CAST(quantile_cont(share, 0.5) AS DOUBLE) AS median_share, CAST(max(share) AS DOUBLE) AS max_share
FROM shares GROUP BY carrier ORDER BY routes DESC, carrier"""
)

ROUTE_CONCENTRATION_TREND_SQL = f"""
WITH dated AS (
    SELECT startingAirport AS origin, destinationAirport AS destination, segmentsAirlineCode AS carrier,
        CAST(date_trunc('month', {day('searchDate')}) AS TIMESTAMP) AS search_month
    FROM itineraries
),
counts AS (
    SELECT origin, destination, search_month, carrier, count(*) AS n FROM dated
    WHERE search_month IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL AND carrier IS NOT NULL
    GROUP BY 1, 2, 3, 4
),
routes AS (
    SELECT origin, destination, search_month, CAST(count(*) AS BIGINT) AS carriers,
        CAST(sum(CAST(n AS HUGEINT) * n) AS DOUBLE) / (CAST(sum(n) AS DOUBLE) * CAST(sum(n) AS DOUBLE)) AS hhi
    FROM counts GROUP BY 1, 2, 3
)
SELECT origin, destination, search_month, carriers, hhi,
    CASE WHEN hhi > 0.25 THEN 'Monopoly' WHEN hhi > 0.15 THEN 'Oligopoly' WHEN hhi IS NOT NULL THEN 'Competitive' END
        AS market_type
FROM routes ORDER BY origin, destination, search_month"""
