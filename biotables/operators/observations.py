"""From date-keyed count cells to distinct observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotables.functions.values import parse_plain_number, serial_to_date
from biotables.operators import cells as C
from biotables.operators.joins import small_side
from biotables.operators.manifest import BY_DATE, count_files
from biotables.operators.samples import clean_sample_ids
from biotables.session import stored_once

# Sheet rows, about, whose observations are made in one group.
ROWS_PER_BLOCK = 256
# Stands for an unknown date, which matches unknown dates only.
NO_DAY = -(1 << 31)

OBSERVATION_COLUMNS = [
    "workbook",
    "eventID",
    "eventDate",
    "scientificName",
    "individualCount",
    "lifeStage",
    "net",
    "fixative",
]


def observations_with_position(
    cells: DataFrame, workbooks: DataFrame, sample_ids: DataFrame
) -> DataFrame:
    """Distinct observations plus the first cell (sheet_row, sheet_col) behind each.

    Each value cell takes the taxon and stage text of its row, then the sample
    ids of its workbook's id sheet whose date equals the cell's date (null
    matching null).  Rows equal in every output column collapse; the smallest
    cell address among them is kept for ordering.
    """
    return _observations(cells, workbooks, sample_ids, with_position=True)


def _observations(cells: DataFrame, workbooks: DataFrame, sample_ids: DataFrame, with_position: bool) -> DataFrame:
    position = ["first_row", "first_col"] if with_position else []
    blocks = _row_blocks(cells, workbooks)
    parts = C.packed_parts(
        cells,
        workbooks,
        BY_DATE,
        ["day", "density"],
        with_col=with_position,
        day=_day(serial_to_date(F.col("header"))),
        # Adding zero makes -0.0 equal to 0.0.
        density=parse_plain_number(F.col("cell")) + F.lit(0.0),
    )
    # Rows with the same labels go where the first of them goes, so equal observations
    # meet there, and the values are shuffled once.
    repeated = small_side(stored_once(C.repeated_rows(cells, workbooks, BY_DATE)))
    first_alike = F.coalesce("first_alike", "sheet_row")
    groups = (
        parts.join(repeated, ["workbook", "sheet_row"], "left")
        .join(F.broadcast(blocks), "workbook")
        .withColumn("first_alike", first_alike)
        .withColumn("block", F.pmod(F.floor(F.col("first_alike") / ROWS_PER_BLOCK), "n_blocks").cast("int"))
        .repartition("workbook", "block")
        .groupBy("workbook", "block", "first_alike")
        .agg(
            F.max("taxa").alias("taxa"),
            F.max("stage").alias("stage"),
            F.collect_list(F.struct("day", "density", *(["sheet_row", "sheet_col"] if with_position else []))).alias("parts"),
        )
    )

    def values(p: Column) -> Column:
        address = [F.array_repeat(p.sheet_row, F.size(p.day)).alias("first_row"), p.sheet_col] if with_position else []
        return F.arrays_zip(p.day, p.density, *address)

    groups = C.distinct_values(groups, F.transform("parts", values), "day", "density")
    dated = _ids_by_day(sample_ids).join(F.broadcast(blocks), "ids_workbook")
    ids = dated.select("workbook", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("block"), "ids")
    return (
        groups.join(ids, ["workbook", "block"], "left")
        .select("workbook", "taxa", "stage", "ids", F.inline_outer("values").alias("day", "density", *position))
        .filter("day IS NOT NULL")
        .select("*", F.explode_outer(F.col("ids")[F.col("day")]).alias("id"))
        .select(
            "workbook",
            F.col("id.event_id").alias("eventID"),
            F.when(F.col("day") != NO_DAY, F.date_from_unix_date("day")).alias("eventDate"),
            F.col("taxa").alias("scientificName"),
            F.col("density").alias("individualCount"),
            F.col("stage").alias("lifeStage"),
            "id.net",
            "id.fixative",
            *position,
        )
    )


def _day(date: Column) -> Column:
    """The date as a number of days; an unknown date is a day of its own."""
    return F.coalesce(F.unix_date(date), F.lit(NO_DAY))


def _row_blocks(cells: DataFrame, workbooks: DataFrame) -> DataFrame:
    """(workbook, ids_workbook, n_blocks): the parts that a workbook's rows are dealt to.

    Long workbooks have more of them, so that no task gets a whole one.
    """
    rows = cells.filter(F.col("sheet_col") == C.TAXA_COL[BY_DATE]).groupBy("workbook").agg(F.count("*").alias("n"))
    n_blocks = F.ceil(F.coalesce("n", F.lit(1)) / ROWS_PER_BLOCK).cast("int")
    files = count_files(workbooks, BY_DATE).select("workbook", "ids_workbook")
    return files.join(rows, "workbook", "left").select("workbook", "ids_workbook", n_blocks.alias("n_blocks"))


def _ids_by_day(sample_ids: DataFrame) -> DataFrame:
    """(ids_workbook, ids): the distinct sample ids of each id sheet, by their day."""
    return (
        clean_sample_ids(sample_ids)
        .groupBy("ids_workbook", _day(F.col("sample_date")).alias("day"))
        .agg(F.collect_set(F.struct("event_id", "net", "fixative")).alias("found"))
        .groupBy("ids_workbook")
        .agg(F.map_from_entries(F.collect_list(F.struct("day", "found"))).alias("ids"))
    )


def tidy_observations(
    cells: DataFrame, workbooks: DataFrame, sample_ids: DataFrame
) -> DataFrame:
    """The distinct observations of every date-keyed workbook.

    No cell addresses are carried along, which are a good part of what is shuffled.
    """
    return _observations(cells, workbooks, sample_ids, with_position=False).select(*OBSERVATION_COLUMNS)
