"""Itineraries filled from their legs, and what scores tell about ratings and votes."""

from __future__ import annotations

import math

import numpy as np
import pytest

from reelroute.operators.quality import SEGMENT_COLS
from reelroute.plans import itinerary_repair as repair
from reelroute.plans import score_effects as effects
from reelroute.plans.films import clean_films, enrich_films
from reelroute.sources.files import read_table
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_repaired_itineraries_match_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same_rows(repair.repair_itineraries_job(spark, tables), repair.REPAIR_ITINERARIES_SQL, tables)


def test_gaps_are_filled_from_legs(spark):
    # itineraries made up for the test
    def row(name, duration, non_stop, distance, origins, targets, distances, departs, arrives):
        lists = dict.fromkeys(SEGMENT_COLS) | {
            "segmentsDepartureAirportCode": origins, "segmentsArrivalAirportCode": targets, "segmentsDistance": distances,
            "segmentsDepartureTimeEpochSeconds": departs, "segmentsArrivalTimeEpochSeconds": arrives,
        }
        fixed = {"legId": name, "searchDate": None, "flightDate": None, "startingAirport": "A", "destinationAirport": "B", "isBasicEconomy": None}
        numbers = {"baseFare": None, "totalFare": None, "seatsRemaining": None, "totalTravelDistance": distance}
        return fixed | {"isRefundable": None, "isNonStop": non_stop, "travelDuration": duration} | numbers | lists

    rows = [
        row("full", "1:00", "False", 7.0, "A", "B", "10", "0", "60"),
        row("sum", "PT2H", None, math.nan, "A||B", "B||C", "20||5", "100||200", "150||400"),
        row("median", "1:00", "True", None, "A||A", "B||B", "None||", "9||8", "7||6"),
        row("unknown", None, "True", None, "A||X", "B||Y", "1", "9||8", "7||6"),
        row("no legs", None, None, None, "", None, None, None, None),
    ]
    kinds = {name: "double" for name in ("baseFare", "totalFare", "seatsRemaining", "totalTravelDistance")}
    raw = spark.createDataFrame([tuple(r.values()) for r in rows], ", ".join(f"{name} {kinds.get(name, 'string')}" for name in rows[0]))
    got = repair.repair_itineraries(raw).select("leg_id", "duration_seconds", "is_non_stop", "total_travel_distance", "filled")
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == {
        "full": (3600.0, False, 7.0, []),
        "sum": (300.0, False, 25.0, ["duration_seconds", "is_non_stop", "total_travel_distance"]),
        "median": (3600.0, True, 20.0, ["total_travel_distance"]),
        "unknown": (None, True, None, []),
        "no legs": (None, None, None, []),
    }


def direct_fit(films: list, outcome) -> dict[int, tuple]:
    """(coefficient, standard error) per score from a fit on the full matrix of indicators."""
    films = [film for film in films if outcome(film) is not None]
    named = lambda film: {name.strip() for name in (film.genre or "").split(",")} - {"", "N/A"}
    genres, decades = sorted(set().union(*map(named, films))), sorted({film.decade for film in films})
    x = np.array([
        [1, *(film.score == s for s in effects.SCORES), *(film.decade == d for d in decades), *(g in named(film) for g in genres)] for film in films
    ], float)
    y = np.array([outcome(film) for film in films])
    inverse, rank = np.linalg.pinv(x), np.linalg.matrix_rank(x)
    fitted = inverse @ y
    left = len(y) - rank
    found = {}
    for i, score in enumerate(effects.SCORES, 1):
        known = np.linalg.matrix_rank(np.vstack([x, np.eye(x.shape[1])[i]])) == rank
        error = math.sqrt(((y - x @ fitted) ** 2).sum() / left * (inverse[i] ** 2).sum()) if known and left else None
        found[score] = (fitted[i] if known else None, error, len(y))
    return found


def compared(films, table) -> None:
    outcomes = {"rating": lambda film: film.imdb_rating, "votes": lambda film: None if film.imdb_votes is None else math.log1p(film.imdb_votes)}
    got = {(r.outcome, r.score): tuple(r)[2:] for r in effects.score_effects(table).collect()}
    assert len(got) == 6
    for name, outcome in outcomes.items():
        for score, expected in direct_fit(films, outcome).items():
            told, known = ([math.nan if v is None else v for v in values] for values in (got[name, score], expected))
            assert told == pytest.approx(known, rel=1e-6, abs=1e-6, nan_ok=True)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_score_effects_match_a_direct_fit(spark, request, folder):
    tables = request.getfixturevalue(folder)
    joined = enrich_films(clean_films(read_table(spark, tables, "score_lines")), read_table(spark, tables, "film_meta")).cache()
    compared(joined.collect(), joined)


def test_effects_that_the_films_do_not_determine(spark):
    schema = "score int, decade int, genre string, imdb_rating double, imdb_votes int"
    # made up: score 2 is always a Western of the 1950s, score 3 never occurs, and Noir and Crime go together
    rows = [
        (0, 1990, "Noir, Crime", 5.0, None), (1, 1990, "Noir,Crime", 6.5, None), (0, 1980, "Noir, Crime, Noir", 7.0, None),
        (1, 1980, "N/A", 6.0, None), (0, 1980, None, 6.2, 10), (2, 1950, "Western", 3.0, None), (1, 1990, "", 4.0, None),
    ]
    table = spark.createDataFrame(rows, schema)
    compared(table.collect(), table)
    got = effects.score_effects(table).where("outcome = 'rating'").collect()
    assert got[0].effect is not None and got[0].std_error is not None and got[1].effect is None and got[2].effect is None
    assert [tuple(r)[2:] for r in effects.score_effects(table.limit(0)).collect()] == [(None, None, 0)] * 6
