"""Jobs that publish date-keyed count workbooks as Darwin Core tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from biotables.operators import cells as C
from biotables.operators import darwin_core as D
from biotables.operators import observations as O
from biotables.operators import samples as S
from biotables.session import Tables, stored_once

# A fixed processing time keeps reruns of the summaries reproducible.
DEFAULT_PROCESSING_TIME = dt.datetime(2025, 1, 1, 0, 0, 0)
DEFAULT_DESCRIPTION = {
    "dataset_title": "Zooplankton abundance time series",
    "contact": "data manager of the monitoring network",
    "institution": "monitoring network",
    "license": "CC-BY-4.0",
    "project": "long-term plankton monitoring",
}


def melt_date_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return C.melt_date_matrix(t.sheet_cells, t.workbooks)


def matrix_descriptors(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return C.matrix_descriptors(t.sheet_cells, t.workbooks)


def clean_sample_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.clean_sample_ids(Tables(spark, base_dir).sample_ids)


def observations_with_position(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return O.observations_with_position(t.sheet_cells, t.workbooks, t.sample_ids)


def tidy_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return O.tidy_observations(t.sheet_cells, t.workbooks, t.sample_ids)


def event_table(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return D.event_table(tidy_observations(spark, base_dir), t.workbooks, t.stations)


def numbered_occurrences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numbered observations; the observations are materialised first because
    every level of the numbering reads them."""
    return D.numbered_occurrences(stored_once(observations_with_position(spark, base_dir)))


def occurrence_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.occurrence_table(numbered_occurrences(spark, base_dir))


def emof_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.emof_table(numbered_occurrences(spark, base_dir))


def run_summary(
    spark: SparkSession, base_dir: str, processing_time=DEFAULT_PROCESSING_TIME
) -> DataFrame:
    t = Tables(spark, base_dir)
    return D.run_summary(tidy_observations(spark, base_dir), t.workbooks, processing_time)


def dataset_metadata(
    spark: SparkSession,
    base_dir: str,
    description: dict | None = None,
    processing_time=DEFAULT_PROCESSING_TIME,
    taxon_validation: bool = True,
) -> DataFrame:
    summary = run_summary(spark, base_dir, processing_time)
    return D.dataset_metadata(summary, description or DEFAULT_DESCRIPTION, taxon_validation)


def publication_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.publication_check(event_table(spark, base_dir), Tables(spark, base_dir).workbooks)
