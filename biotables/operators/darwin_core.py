"""Darwin Core event, occurrence and measurement-or-fact (eMoF) tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotables.functions.values import number_text
from biotables.operators.manifest import BY_DATE, count_files
from biotables.operators.observations import OBSERVATION_COLUMNS
from biotables.operators.sequence import nested_row_number

SITE_COLUMNS = [
    ("decimal_latitude", "decimalLatitude"),
    ("decimal_longitude", "decimalLongitude"),
    ("locality", "locality"),
    ("country", "country"),
    ("state_province", "stateProvince"),
    ("water_body", "waterBody"),
    ("maximum_depth_m", "maximumDepthInMeters"),
    ("minimum_depth_m", "minimumDepthInMeters"),
    ("sampling_protocol", "samplingProtocol"),
    ("sample_size_value", "sampleSizeValue"),
    ("sample_size_unit", "sampleSizeUnit"),
]
EVENT_COLUMNS = ["workbook", "eventID", "eventDate"] + [dwc for _, dwc in SITE_COLUMNS]
OCCURRENCE_COLUMNS = [
    "workbook",
    "eventID",
    "occurrenceID",
    "scientificName",
    "individualCount",
    "lifeStage",
    "occurrenceStatus",
]
EMOF_COLUMNS = [
    "workbook",
    "eventID",
    "eventDate",
    "occurrenceID",
    "measurementType",
    "measurementValue",
    "measurementUnit",
    "measurementRemarks",
]
# Measurement facts of an occurrence: (type, unit, remark), in output order.
FACTS = [
    ("individualCount", "individuals per cubic meter", "Abundance count from microscopic analysis"),
    ("lifeStage", "categorical", "Development stage classification"),
    ("net", "text", None),
    ("fixative", "text", None),
]
# Sheet rows that are numbered together within an event.
ROWS_PER_LEVEL = 256
REQUIRED_EVENT_FIELDS = ["eventID", "eventDate", "decimalLatitude", "decimalLongitude"]
REQUIRED_OCCURRENCE_FIELDS = ["eventID", "occurrenceID", "scientificName", "occurrenceStatus"]


def site_attributes(workbooks: DataFrame, stations: DataFrame) -> DataFrame:
    """(workbook, site columns) for every date-keyed workbook; unknown stations null."""
    files = count_files(workbooks, BY_DATE).select("workbook", "station_code")
    site = stations.select("station_code", *[F.col(s).alias(d) for s, d in SITE_COLUMNS])
    return files.join(site, "station_code", "left").drop("station_code")


def event_table(observations: DataFrame, workbooks: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per distinct (workbook, eventID, eventDate), with site attributes."""
    events = observations.select("workbook", "eventID", "eventDate").distinct()
    return events.join(site_attributes(workbooks, stations), "workbook", "left").select(
        *EVENT_COLUMNS
    )


def occurrence_status(count: F.Column) -> F.Column:
    """present above zero, absent at zero or below, null when unknown."""
    return F.when(count > 0, F.lit("present")).when(count <= 0, F.lit("absent"))


def numbered_occurrences(observations_with_position: DataFrame) -> DataFrame:
    """Observations numbered 1..N per workbook by eventID (nulls last), then cell.

    The numbering is split into levels (event, then a range of sheet rows) so that
    no task numbers more than one range of an event at once, and the table of
    offsets stays far smaller than the observations.
    """
    obs = observations_with_position
    numbered = nested_row_number(
        obs,
        partition=["workbook"],
        levels=[
            [F.col("eventID").isNull(), F.coalesce(F.col("eventID"), F.lit(""))],
            [F.floor(F.col("first_row") / ROWS_PER_LEVEL)],
        ],
        final_order=[F.col("first_row"), F.col("first_col")],
        out="occ_n",
    )
    occurrence_id = F.concat(
        F.coalesce(F.col("eventID"), F.lit("NA")), F.lit("-occ"), F.col("occ_n").cast("string")
    )
    return numbered.withColumn("occurrenceID", occurrence_id).withColumn(
        "occurrenceStatus", occurrence_status(F.col("individualCount"))
    )


def occurrence_table(numbered: DataFrame) -> DataFrame:
    return numbered.select(*OCCURRENCE_COLUMNS)


def emof_table(numbered: DataFrame) -> DataFrame:
    """One text row per non-empty fact of each occurrence."""
    facts = F.array(
        *[
            F.struct(
                F.lit(kind).alias("measurementType"),
                (
                    number_text(F.col(kind))
                    if kind == "individualCount"
                    else F.col(kind).cast("string")
                ).alias("measurementValue"),
                F.lit(unit).alias("measurementUnit"),
                F.lit(remark).cast("string").alias("measurementRemarks"),
            )
            for kind, unit, remark in FACTS
        ]
    )
    return (
        numbered.select(
            "workbook",
            "eventID",
            F.date_format("eventDate", "yyyy-MM-dd").alias("eventDate"),
            "occurrenceID",
            F.inline(facts),
        )
        .filter(F.col("measurementValue").isNotNull() & (F.col("measurementValue") != ""))
        .select(*EMOF_COLUMNS)
    )


def run_summary(observations: DataFrame, workbooks: DataFrame, processing_time) -> DataFrame:
    """One row per date-keyed workbook: table sizes, date range, distinct taxa.

    Every observation is one occurrence, and its non-empty facts are the
    measurements, so nothing needs to be numbered to be counted.
    """
    files = count_files(workbooks, BY_DATE).select("workbook", "ids_workbook")
    facts = [F.when(F.col(kind).isNotNull() & (F.col(kind).cast("string") != ""), 1).otherwise(0) for kind, _, _ in FACTS]
    counts = observations.groupBy("workbook").agg(
        F.count_distinct(F.struct("eventID", "eventDate")).alias("total_events"),
        F.count("*").alias("total_occurrences"),
        F.sum(sum(facts[1:], facts[0])).alias("total_measurements"),
        F.min("eventDate").alias("date_min"),
        F.max("eventDate").alias("date_max"),
        F.count_distinct(F.struct("scientificName")).alias("unique_taxa"),
    )

    def total(name: str) -> Column:
        return F.coalesce(name, F.lit(0).cast("bigint")).alias(name)

    return files.join(counts, "workbook", "left").select(
        F.lit(processing_time).cast("timestamp").alias("processing_time"),
        "workbook",
        "ids_workbook",
        *map(total, ("total_events", "total_occurrences", "total_measurements")),
        "date_min",
        "date_max",
        total("unique_taxa"),
    )


def dataset_metadata(summary: DataFrame, description: dict, taxon_validation: bool = True) -> DataFrame:
    """One descriptive row per published workbook: caller fields plus run totals."""
    return summary.select(
        "workbook",
        *[
            F.lit(description.get(k)).cast("string").alias(k)
            for k in ("dataset_title", "contact", "institution", "license", "project")
        ],
        F.col("processing_time"),
        F.lit(bool(taxon_validation)).alias("taxon_validation"),
        "total_events",
        "total_occurrences",
        F.col("date_min").alias("date_range_start"),
        F.col("date_max").alias("date_range_end"),
    )


def publication_check(
    events: DataFrame, workbooks: DataFrame, occurrence_columns: Sequence[str] = OCCURRENCE_COLUMNS
) -> DataFrame:
    """Per date-keyed workbook: required columns present (filling is not checked),
    events missing coordinates or dates."""
    files = count_files(workbooks, BY_DATE).select("workbook")
    ev_ok = set(REQUIRED_EVENT_FIELDS) <= set(events.columns)
    occ_ok = set(REQUIRED_OCCURRENCE_FIELDS) <= set(occurrence_columns)
    counts = events.groupBy("workbook").agg(
        F.count_if(F.col("decimalLatitude").isNull() | F.col("decimalLongitude").isNull()).alias(
            "missing_coords"
        ),
        F.count_if(F.col("eventDate").isNull()).alias("missing_dates"),
        F.count("*").alias("total_events"),
    )
    zero = F.lit(0).cast("bigint")
    return files.join(counts, "workbook", "left").select(
        "workbook",
        F.lit(ev_ok).alias("event_fields_complete"),
        F.lit(occ_ok).alias("occurrence_fields_complete"),
        F.coalesce("missing_coords", zero).alias("missing_coords"),
        F.coalesce("missing_dates", zero).alias("missing_dates"),
        F.coalesce("total_events", zero).alias("total_events"),
    )


__all__ = [
    "OBSERVATION_COLUMNS",
    "event_table",
    "numbered_occurrences",
    "occurrence_table",
    "emof_table",
    "run_summary",
    "dataset_metadata",
    "publication_check",
]
