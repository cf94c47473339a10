"""Quality checks, vocabulary mapping and bundle validation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biotables.operators import cells as C
from biotables.operators import darwin_core as D
from biotables.operators import quality as Q
from biotables.operators import samples as S
from biotables.operators import taxonomy as T
from biotables.operators import vocabulary as V
from biotables.operators.manifest import BY_DATE, BY_SAMPLE, COUNT_LAYOUTS, count_files
from biotables.plans.publication import (
    emof_table,
    event_table,
    tidy_observations,
)
from biotables.session import Tables, scratch_path, stored_once


def event_completeness(spark, base_dir):
    return Q.event_completeness(event_table(spark, base_dir), Tables(spark, base_dir).workbooks)


def missing_coordinates(spark, base_dir):
    return Q.missing_coordinates(event_table(spark, base_dir), Tables(spark, base_dir).workbooks)


def station_bounds_check(spark, base_dir):
    return Q.station_bounds_check(Tables(spark, base_dir).stations)


def late_landing_report(spark, base_dir):
    t = Tables(spark, base_dir)
    return Q.late_landing_report(t.workbooks, t.sample_ids)


def map_vocabulary(spark, base_dir):
    return V.map_vocabulary(emof_table(spark, base_dir), Tables(spark, base_dir).term_vocabulary)


def vocabulary_conflicts(spark, base_dir):
    return V.vocabulary_conflicts(Tables(spark, base_dir).term_vocabulary)


def matrix_cell_validation(spark, base_dir, quarantine: str | None = None):
    """Write unusable cells and columns to the quarantine table; return what it holds."""
    t = Tables(spark, base_dir)
    quarantine = quarantine or scratch_path(spark, "quarantine")
    found = C.matrix_cell_validation(t.sheet_cells, t.workbooks)
    found.write.mode("overwrite").parquet(quarantine)
    return spark.read.schema(found.schema).parquet(quarantine)


def duplicate_matrix_rows(spark, base_dir):
    t = Tables(spark, base_dir)
    return C.duplicate_matrix_rows(t.sheet_cells, t.workbooks)


def sample_id_conflicts(spark, base_dir):
    t = Tables(spark, base_dir)
    return S.sample_id_conflicts(t.sample_ids, t.workbooks, t.sheet_cells)


def sample_id_components(spark, base_dir):
    return S.sample_id_components(Tables(spark, base_dir).sample_ids)


def used_terms(cells: DataFrame, workbooks: DataFrame, sample_ids: DataFrame) -> DataFrame:
    """(term_kind, local_term, n_uses) for stage, net and fixative texts in use."""
    stages = []
    for layout in (BY_DATE, BY_SAMPLE):
        stages.append(
            C.layout_cells(cells, workbooks, layout)
            .filter(F.col("sheet_col") == C.STAGE_COL[layout])
            .select("workbook", "sheet_row", F.col("cell").alias("local_term"))
            .distinct()
            .select(F.lit("stage").alias("term_kind"), "local_term")
        )
    nets = sample_ids.select(F.lit("net").alias("term_kind"), F.col("net").alias("local_term"))
    fixes = sample_ids.select(F.lit("fixative").alias("term_kind"), F.col("fixative").alias("local_term"))
    used = stages[0].unionByName(stages[1]).unionByName(nets).unionByName(fixes)
    return (
        used.filter(F.col("local_term").isNotNull() & (F.col("local_term") != ""))
        .groupBy("term_kind", "local_term")
        .agg(F.count("*").alias("n_uses"))
    )


def suggest_vocabulary_terms(spark, base_dir):
    t = Tables(spark, base_dir)
    return V.suggest_terms(used_terms(t.sheet_cells, t.workbooks, t.sample_ids), t.term_vocabulary)


def validate_bundle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per date-keyed workbook: taxonomy, vocabulary and required-field checks."""
    t = Tables(spark, base_dir)
    observations = stored_once(tidy_observations(spark, base_dir))
    # Facts are only counted, so their occurrences need no number.
    emof = D.emof_table(observations.withColumn("occurrenceID", F.lit(None).cast("string")))
    events = D.event_table(observations, t.workbooks, t.stations)
    names = observations.select("workbook", "scientificName").filter(
        F.col("scientificName").isNotNull()
    ).distinct()
    resolution = T.name_resolution(
        names.select(F.col("scientificName").alias("original_name")).distinct(), t.taxon_register
    ).select(F.col("original_name").alias("scientificName"), "acceptedTaxonID")
    taxa = (
        names.join(resolution, "scientificName", "left")
        .groupBy("workbook")
        .agg(
            F.count("*").alias("taxa"),
            F.count_if(F.col("acceptedTaxonID").isNotNull()).alias("taxa_resolved"),
        )
    )
    mapped = (
        V.map_vocabulary(emof, t.term_vocabulary)
        .groupBy("workbook")
        .agg(
            F.count("*").alias("measurements"),
            F.count_if(F.col("value_uri").isNotNull() | F.col("unit_uri").isNotNull()).alias(
                "measurements_mapped"
            ),
        )
    )
    check = D.publication_check(events, t.workbooks)
    zero = F.lit(0).cast("bigint")
    return (
        check.join(taxa, "workbook", "left")
        .join(mapped, "workbook", "left")
        .select(
            "workbook",
            F.coalesce("taxa", zero).alias("taxa"),
            F.coalesce("taxa_resolved", zero).alias("taxa_resolved"),
            F.coalesce("measurements", zero).alias("measurements"),
            F.coalesce("measurements_mapped", zero).alias("measurements_mapped"),
            "event_fields_complete",
            "occurrence_fields_complete",
            "missing_coords",
            "missing_dates",
        )
    )


def curation_worklist(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Everything to mend in each count workbook and its sample ids, as one table.

    Written to ``out``, where it replaces the earlier list; returned as written.
    """
    t = Tables(spark, base_dir)
    out = out or scratch_path(spark, "curation-worklist")
    files = count_files(t.workbooks, *COUNT_LAYOUTS)
    ids_of = files.select("workbook", "ids_workbook")
    rows = F.count("*").alias("n")

    bad_cells = C.matrix_cell_validation(t.sheet_cells, t.workbooks).groupBy(
        "workbook",
        F.col("reason").alias("issue"),
        F.when(F.col("reason") == "header_not_a_date", F.col("header")).otherwise(F.col("cell")).alias("detail"),
    ).agg(rows)
    repeated = (
        C.duplicate_matrix_rows(t.sheet_cells, t.workbooks).filter("conflicting")
        .groupBy("workbook", F.lit("conflicting_rows").alias("issue"), F.col("taxa").alias("detail"))
        .agg(F.sum("n_rows").alias("n"))
    )
    unmatched = T.unmatched_names_report(t.sheet_cells, t.taxon_register).select("original_name")
    used = (
        t.sheet_cells.filter(F.col("header") == T.TAXA_HEADER)
        .join(files.select("workbook"), "workbook", "left_semi")
        .select("workbook", "sheet_row", F.col("cell").alias("detail"))
        .distinct()
    )
    names = used.join(unmatched, used.detail.eqNullSafe(unmatched.original_name), "left_semi").groupBy(
        "workbook", F.lit("unmatched_name").alias("issue"), "detail"
    ).agg(rows)
    conflicts = S.sample_id_conflicts(t.sample_ids, t.workbooks, t.sheet_cells).join(ids_of, "ids_workbook").select(
        "workbook", "issue", "detail", "n"
    )
    facts = D.emof_table(tidy_observations(spark, base_dir).withColumn("occurrenceID", F.lit(None).cast("string")))
    unmapped = (
        V.map_vocabulary(facts, t.term_vocabulary)
        .filter(F.col("measurementType").isin(*V.VALUE_KIND) & F.col("value_term").isNull())
        .groupBy("workbook", F.concat(F.lit("unmapped_"), "measurementType").alias("issue"), F.col("measurementValue").alias("detail"))
        .agg(rows)
    )
    no_ids = ids_of.join(t.sample_ids.select("ids_workbook").distinct(), "ids_workbook", "left_anti").select(
        "workbook", F.lit("ids_missing").alias("issue"), F.col("ids_workbook").alias("detail"), F.lit(1).cast("bigint").alias("n")
    )
    found = bad_cells
    for part in (repeated, names, conflicts, unmapped, no_ids):
        found = found.unionByName(part)
    found.write.mode("overwrite").parquet(out)
    return spark.read.schema(found.schema).parquet(out)
