"""Abundance and biodiversity analyses of the published observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biotables.operators import analysis as A
from biotables.operators import cells as C
from biotables.operators import community, comparison
from biotables.operators.manifest import BY_DATE, BY_SAMPLE
from biotables.plans.observation_store import harmonized_observations, stored_observations
from biotables.session import Tables


def resolved_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated observations with a density of the date-keyed workbooks, from the stored table."""
    return (
        stored_observations(spark, base_dir, BY_DATE)
        .filter("density IS NOT NULL AND date IS NOT NULL")
        .select(
            "workbook",
            F.col("event_id").alias("eventID"),
            F.col("date").alias("eventDate"),
            F.col("taxa").alias("scientificName"),
            F.col("density").alias("individualCount"),
            F.col("stage").alias("lifeStage"),
            "station_code",
            F.col("accepted_name").alias("accepted"),
            "family",
            F.year("date").alias("year"),
        )
    )


def station_year_richness(spark, base_dir):
    return A.station_year_richness(resolved_observations(spark, base_dir))


def approx_station_richness(spark, base_dir):
    return A.approx_station_richness(resolved_observations(spark, base_dir))


def taxon_occupancy(spark, base_dir):
    return A.taxon_occupancy(resolved_observations(spark, base_dir))


def monthly_climatology(spark, base_dir):
    return A.monthly_climatology(resolved_observations(spark, base_dir))


def annual_anomaly(spark, base_dir):
    return A.annual_anomaly(resolved_observations(spark, base_dir))


def abundance_trend(spark, base_dir):
    return A.abundance_trend(resolved_observations(spark, base_dir))


def seasonal_timing(spark, base_dir):
    return A.seasonal_timing(resolved_observations(spark, base_dir))


def rarefied_richness(spark, base_dir):
    return community.rarefied_richness(resolved_observations(spark, base_dir))


def community_shift(spark, base_dir, min_years: int = 3):
    return community.community_shift(resolved_observations(spark, base_dir), min_years)


def community_ordination(spark, base_dir, k: int = 2):
    return community.community_ordination(resolved_observations(spark, base_dir), k)


def workbook_overlaps(spark, base_dir):
    return comparison.workbook_overlaps(harmonized_observations(spark, base_dir))


def first_last_seen(spark, base_dir):
    return A.first_last_seen(resolved_observations(spark, base_dir))


def top_taxa_per_station(spark, base_dir, k: int = 10):
    return A.top_taxa_per_station(resolved_observations(spark, base_dir), k)


def event_diversity(spark, base_dir):
    return A.event_diversity(resolved_observations(spark, base_dir))


def community_turnover(spark, base_dir):
    return A.community_turnover(resolved_observations(spark, base_dir))


def stage_structure(spark, base_dir):
    return A.stage_structure(resolved_observations(spark, base_dir))


def family_abundance_rollup(spark, base_dir):
    return A.family_abundance_rollup(resolved_observations(spark, base_dir))


def sampling_gaps(spark, base_dir, max_gap: int = 45):
    return A.sampling_gaps(stored_observations(spark, base_dir, BY_DATE), max_gap)


def taxon_cooccurrence(spark, base_dir, min_events: int = 1):
    return A.taxon_cooccurrence(resolved_observations(spark, base_dir), min_events)


def abundance_outliers(spark, base_dir, threshold: float = 5.0):
    return A.abundance_outliers(resolved_observations(spark, base_dir), threshold)


def abundance_quantiles(spark, base_dir):
    return A.abundance_quantiles(resolved_observations(spark, base_dir))


def abundance_forecast(spark, base_dir):
    return A.abundance_forecast(resolved_observations(spark, base_dir))


def matrix_row_names(cells: DataFrame, workbooks: DataFrame) -> DataFrame:
    """(workbook, sheet_row, name): the TAXA text of every count-matrix row."""
    parts = []
    for layout in (BY_DATE, BY_SAMPLE):
        rows = C.layout_cells(cells, workbooks, layout).select("workbook", "sheet_row").distinct()
        names = (
            C.layout_cells(cells, workbooks, layout)
            .filter(F.col("sheet_col") == C.TAXA_COL[layout])
            .select("workbook", "sheet_row", F.col("cell").alias("name"))
            .dropDuplicates(["workbook", "sheet_row"])
        )
        parts.append(rows.join(names, ["workbook", "sheet_row"], "left"))
    return parts[0].unionByName(parts[1])


def frequent_raw_names(spark, base_dir, min_share: float = 0.01):
    t = Tables(spark, base_dir)
    return A.frequent_raw_names(matrix_row_names(t.sheet_cells, t.workbooks), min_share)
