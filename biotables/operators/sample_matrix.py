"""Sample-keyed count workbooks: columns headed by sample ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biotables.functions.values import parse_plain_number
from biotables.operators import cells as C
from biotables.operators.manifest import BY_SAMPLE, count_files, workbook_stations
from biotables.operators.samples import clean_sample_ids, sample_columns


def sample_matrix_observations(cells: DataFrame, workbooks: DataFrame, sample_ids: DataFrame) -> DataFrame:
    """Cells of sample-keyed workbooks fully joined to their sample ids.

    A cell whose cleaned header has no id row keeps a null date; an id row
    without a column gives one row with null cell fields.
    """
    cols = sample_columns(cells, workbooks).select(
        F.col("workbook").alias("col_workbook"),
        F.col("sheet_col").alias("col_sheet_col"),
        F.col("header").alias("col_header"),
        "sample_id",
    )
    cell_rows = C.value_cells(cells, workbooks, BY_SAMPLE)
    values = cell_rows.join(
        cols,
        (cell_rows.workbook == cols.col_workbook)
        & (cell_rows.sheet_col == cols.col_sheet_col)
        & cell_rows.header.eqNullSafe(cols.col_header),
    ).drop("col_workbook", "col_sheet_col", "col_header")
    labels = C.row_labels(cells, workbooks, BY_SAMPLE)
    cell_side = values.join(labels, ["workbook", "sheet_row"], "left").select(
        "workbook",
        "sheet_row",
        "sheet_col",
        "sample_id",
        "taxa",
        "stage",
        parse_plain_number(F.col("cell")).alias("ind_m3"),
    )
    files = count_files(workbooks, BY_SAMPLE).select("workbook", "ids_workbook")
    id_side = (
        clean_sample_ids(sample_ids)
        .join(files, "ids_workbook")
        .select(
            F.col("workbook").alias("id_workbook"),
            F.col("event_id").alias("id_key"),
            F.col("sample_date").alias("date"),
        )
    )
    joined = cell_side.join(
        id_side,
        (F.col("workbook") == F.col("id_workbook")) & (F.col("sample_id") == F.col("id_key")),
        "full",
    )
    return joined.select(
        F.coalesce("workbook", "id_workbook").alias("workbook"),
        "sheet_row",
        "sheet_col",
        F.coalesce("sample_id", "id_key").alias("sample_id"),
        "date",
        "taxa",
        "stage",
        "ind_m3",
    )


def sum_abundance(observations: DataFrame, workbooks: DataFrame) -> DataFrame:
    return (
        observations.filter(F.col("ind_m3").isNotNull())
        .join(workbook_stations(workbooks), "workbook", "left")
        .groupBy("station_code", "date", "taxa")
        .agg(F.sum("ind_m3").alias("ind_m3"))
    )


def taxon_series(sums: DataFrame, selected: list[str] | None = None) -> DataFrame:
    rows = sums.filter(F.col("taxa").isin(*selected)) if selected else sums
    w = Window.partitionBy("station_code", "taxa").orderBy(F.asc_nulls_last("date"))
    return rows.select(
        "station_code", "taxa", "date", "ind_m3", F.row_number().over(w).cast("int").alias("series_pos")
    )


def slice_distinct_names(cells: DataFrame, first: int = 20, last: int = 60) -> DataFrame:
    """Distinct TAXA texts at positions first..last of first-seen order.

    Only the first ``last`` names in order are ever gathered: each partition
    keeps its own top ``last`` before they are merged.
    """
    names = (
        cells.filter(F.col("header") == "TAXA")
        .groupBy(F.col("cell").alias("taxa"))
        .agg(F.min(F.struct("workbook", "sheet_row")).alias("first_seen"))
    )
    head = names.orderBy("first_seen").limit(last)
    w = Window.orderBy("first_seen")
    return (
        head.withColumn("position", F.row_number().over(w).cast("int"))
        .filter(F.col("position") >= first)
        .select("position", "taxa")
    )
