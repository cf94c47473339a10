"""Observations of both workbook layouts in one shape, under accepted names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotables.operators.joins import small_side
from biotables.operators.manifest import workbook_stations
from biotables.operators.taxonomy import name_resolution
from biotables.operators.vocabulary import preferred_terms
from biotables.session import stored_once

HARMONIZED_COLUMNS = [
    "workbook",
    "station_code",
    "decimal_latitude",
    "decimal_longitude",
    "event_id",
    "date",
    "taxa",
    "accepted_name",
    "family",
    "life_stage",
    "density",
]


def harmonize(
    observations: DataFrame,
    texts: DataFrame,
    workbooks: DataFrame,
    stations: DataFrame,
    register: DataFrame,
    vocabulary: DataFrame,
) -> DataFrame:
    """Add station, position, accepted name, family and preferred stage to observations.

    ``observations`` has (workbook, event_id, date, taxa, stage, density), and
    ``texts`` each of their taxon texts once, as ``original_name``.  Every
    join meets at most one row, so observations are neither lost nor multiplied;
    what is not found is null, and a stage without preferred term stays as it is.
    """
    # Stored, so that names are parsed once each and not once for every observation.
    names = name_resolution(stored_once(texts), register)
    places = workbook_stations(workbooks).join(
        stations.select("station_code", "decimal_latitude", "decimal_longitude"), "station_code", "left"
    )
    stages = preferred_terms(vocabulary).filter("term_kind = 'stage'").select(F.col("local_term").alias("stage"), "preferred_term")
    return (
        observations.join(F.broadcast(places), "workbook", "left")
        .join(
            small_side(stored_once(names.select(F.col("original_name").alias("taxa"), F.col("acceptedNameUsage").alias("accepted_name"), "family"))),
            "taxa",
            "left",
        )
        .join(F.broadcast(stages), "stage", "left")
        .select(*HARMONIZED_COLUMNS[:9], "stage", F.coalesce("preferred_term", "stage").alias("life_stage"), "density")
    )
