"""Named jobs over a folder of tables, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelroute.plans import fare_model, fare_watch, film_insights, film_updates, films, flight_insights, flights, ingest, itinerary_repair, score_effects
from reelroute.streaming import jobs as streaming

Job = Callable[[SparkSession, str], DataFrame]


def _collect(*modules) -> dict[str, Job]:
    found: dict[str, Job] = {}
    for module in modules:
        for name in dir(module):
            if name.endswith("_job") and callable(getattr(module, name)):
                found[name[: -len("_job")]] = getattr(module, name)
    return found


JOBS: dict[str, Job] = _collect(
    films, film_insights, film_updates, flights, flight_insights, fare_watch, ingest, fare_model, itinerary_repair, score_effects, streaming
)


def _written(job: Job, write: Callable[[DataFrame, str], None]) -> Callable[[SparkSession, str, str], None]:
    return lambda spark, tables, out: write(job(spark, tables), out)


#: Jobs whose result has a file format of its own, and how each writes it to a folder.
OWN_FORMATS: dict[str, Callable[[SparkSession, str, str], None]] = {
    "clean_films": _written(films.clean_films_job, films.write_clean_films),
    "score_unique_labels": _written(films.score_unique_labels_job, films.write_unique_labels),
    "enrich_films": _written(films.enrich_films_job, films.write_joined_films),
    "load_itineraries": _written(flights.load_itineraries_job, flights.write_typed_itineraries),
    "market_structure": _written(flights.market_structure_job, flights.write_routes),
    "ingest_score_api": ingest.write_score_ingest,
    "rejected_score_lines": _written(film_insights.rejected_score_lines_job, film_insights.write_rejected_lines),
    "refresh_film_dataset": _written(film_updates.refresh_film_dataset_job, film_updates.write_refreshed_films),
    "film_dataset_from_files": film_insights.write_film_dataset,
    "clean_itineraries": flight_insights.write_clean_itineraries,
    "repair_itineraries": _written(itinerary_repair.repair_itineraries_job, itinerary_repair.write_repaired_itineraries),
}
