"""The landed-file manifest: which workbook holds what, for which station."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BY_DATE = "counts_by_date"
BY_SAMPLE = "counts_by_sample"
SAMPLE_IDS = "sample_ids"
COUNT_LAYOUTS = (BY_DATE, BY_SAMPLE)


def count_files(workbooks: DataFrame, *layouts: str) -> DataFrame:
    """One row per count workbook of the given layouts, repeats landed once.

    Columns: workbook, content, station_code, ids_workbook.
    """
    return (
        workbooks.filter(F.col("content").isin(*layouts))
        .select("workbook", "content", "station_code", "ids_workbook")
        .dropDuplicates(["workbook"])
    )


def workbook_stations(workbooks: DataFrame) -> DataFrame:
    """(workbook, station_code) for every count workbook."""
    return count_files(workbooks, *COUNT_LAYOUTS).select("workbook", "station_code")
