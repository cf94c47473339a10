"""The stored table of observations that analyses read instead of the workbooks.

Melting the cells and matching the names is most of the work of an analysis, and is
the same for all.  It is done once for each workbook layout and written to the
shared folder; the table is found again as long as its source files stay as they are.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biotables.operators.cells import label_texts
from biotables.operators.harmonized import HARMONIZED_COLUMNS, harmonize
from biotables.operators.manifest import BY_DATE, BY_SAMPLE
from biotables.operators.observations import tidy_observations
from biotables.operators.sample_matrix import sample_matrix_observations
from biotables.session import Tables, checkpoint_dir
from biotables.sinks import files, versioned

SOURCES = ("sheet_cells", "workbooks", "sample_ids", "stations", "taxon_register", "term_vocabulary")
# Columns of the observations of each layout, as (event_id, date, taxa, stage, density).
NAMED = {
    BY_DATE: ("eventID", "eventDate", "scientificName", "lifeStage", "individualCount"),
    BY_SAMPLE: ("sample_id", "date", "taxa", "stage", "ind_m3"),
}


def store_path(spark: SparkSession, base_dir: str) -> str:
    """Folder of the table made from the source files as they are now."""
    stamps = [stamp for name in SOURCES for stamp in files.file_stamps(spark, f"{base_dir}/{name}.parquet")]
    digest = hashlib.sha256("\n".join(stamps).encode()).hexdigest()[:32]
    return f"{checkpoint_dir(spark).rstrip('/')}/observations-{digest}"


def stored_observations(spark: SparkSession, base_dir: str, layout: str) -> DataFrame:
    """All observations of one layout, null densities included, from the stored table.

    Rows stay in the order in which the workbooks are melted, so that writing the table
    moves no observation between tasks.
    """
    path = f"{store_path(spark, base_dir)}/{layout}"
    if versioned.latest_version(spark, path) is None:
        t = Tables(spark, base_dir)
        melt = {BY_DATE: tidy_observations, BY_SAMPLE: sample_matrix_observations}[layout]
        rows = melt(t.sheet_cells, t.workbooks, t.sample_ids)
        named = rows.select("workbook", *[F.col(c).alias(n) for c, n in zip(NAMED[layout], ("event_id", "date", "taxa", "stage", "density"))])
        # The texts come from the labels, so the observations are melted and written once.
        table = harmonize(named, label_texts(t.sheet_cells, t.workbooks, layout), t.workbooks, t.stations, t.taxon_register, t.term_vocabulary)
        versioned.commit(spark, path, table)
    return versioned.read_latest(spark, path)


def harmonized_observations(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """Observations with a density of both layouts, as one analysis table.

    With ``table_root`` the table is also committed there as a new version, for
    analyses in other applications.
    """
    parts = [stored_observations(spark, base_dir, layout) for layout in (BY_DATE, BY_SAMPLE)]
    table = parts[0].unionByName(parts[1]).filter("density IS NOT NULL").select(*HARMONIZED_COLUMNS)
    if table_root is None:
        return table
    versioned.commit(spark, table_root, table)
    return versioned.read_latest(spark, table_root)
