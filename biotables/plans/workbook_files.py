"""Publishing count workbooks straight from their landed files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biotables.operators.manifest import SAMPLE_IDS
from biotables.plans.exports import Bundle, missing_references, write_bundle, write_issues
from biotables.session import Tables, reliable_checkpoint, scratch_path
from biotables.sources.workbook_files import readable_cells, workbook_table_cells

SAMPLE_ID_HEADERS = {"date_cell": "date", "sample_id": "sample_id", "net": "net", "fixative": "fixative"}


def sample_id_rows(cells: DataFrame) -> DataFrame:
    """Rows of sample-id sheets from their cells, columns found by header in any order."""

    def column(header: str) -> Column:
        return F.max(F.when(F.lower(F.trim("header")) == header, F.col("cell")))

    return cells.groupBy(F.col("workbook").alias("ids_workbook"), F.col("sheet_row").cast("int").alias("id_row")).agg(
        *[column(header).alias(name) for name, header in SAMPLE_ID_HEADERS.items()]
    )


class LandedFiles(Tables):
    """The source tables, with workbooks and sample ids read from landed files.

    A file is named by its path.  Files are decoded once; what can't be read is in
    ``problems`` (workbook, problem) and left out of every other table.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        landed = self.workbook_files
        scanned = reliable_checkpoint(workbook_table_cells(landed.withColumnRenamed("file_path", "path")))
        self.sheet_cells, self.problems = readable_cells(scanned)
        self.workbooks = landed.select(
            F.col("file_path").alias("workbook"),
            F.col("kind").alias("content"),
            "station_code",
            F.col("ids_path").alias("ids_workbook"),
            "landed_at",
        ).join(self.problems.select("workbook"), "workbook", "left_anti")
        id_sheets = self.workbooks.filter(F.col("content") == SAMPLE_IDS).select("workbook")
        self.sample_ids = sample_id_rows(self.sheet_cells.join(id_sheets, "workbook", "left_semi"))


def workbook_files_publication(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, taxon_validation: bool = True
) -> DataFrame:
    """Publish landed count files as Darwin Core tables; return their occurrences.

    Written under ``out_dir``: the CSV folders event, occurrence, emof, observations
    and metadata, where a rerun replaces the rows of the same file, and ``issues``
    with the files that can't be read, counts files whose sample ids are missing
    (their events have no id) and unknown stations.  Without ``taxon_validation``
    names are not looked up in the register and ``taxon_id`` is null.
    """
    out_dir = out_dir or scratch_path(spark, "darwin-core-files")
    t = LandedFiles(spark, base_dir)
    unreadable = t.problems.select("workbook", F.lit("unreadable_file").alias("issue"), F.col("problem").alias("detail"))
    write_issues(spark, missing_references(t, t.workbooks).unionByName(unreadable), out_dir)
    bundle = Bundle(t, t.workbooks, taxon_validation=taxon_validation)
    write_bundle(bundle, out_dir)
    return bundle.occurrences_with_taxon("eventDate").select(
        "workbook", "eventID", "eventDate", "occurrenceID", "scientificName", "individualCount", "lifeStage",
        "occurrenceStatus", "taxon_id",
    )
