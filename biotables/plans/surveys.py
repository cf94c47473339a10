"""Jobs over the landed survey API pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biotables.operators import comparison
from biotables.operators import flat_surveys as L
from biotables.operators import survey_taxa as X
from biotables.operators import surveys as S
from biotables.operators.analysis import present
from biotables.plans.analysis import resolved_observations
from biotables.plans.publication import event_table
from biotables.session import Tables, reliable_checkpoint, scratch_path, ship_package
from biotables.sinks import versioned
from biotables.sinks.csv import write_csv_folder
from biotables.sources import survey_pages as P


def parsed_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed pages, materialised once: bodies are large and parsed once."""
    ship_package(spark)
    return reliable_checkpoint(P.parse_pages(Tables(spark, base_dir).survey_pages))


def record_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.page_record_rows(parsed_pages(spark, base_dir))


def current_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.current_records(record_rows(spark, base_dir))


def decode_json_pages(spark, base_dir):
    return P.decoded_pages(parsed_pages(spark, base_dir), "json")


def decode_xml_pages(spark, base_dir):
    return P.decoded_pages(parsed_pages(spark, base_dir), "xml")


def check_unique_ids(spark, base_dir, mode: str = "warn"):
    return S.check_unique_ids(record_rows(spark, base_dir), mode)


def survey_upsert(spark, base_dir, table_root: str | None = None):
    """Merge the landed records into the stored submissions table; return its rows."""
    table_root = table_root or scratch_path(spark, "submissions")
    return S.survey_upsert(upsert_submissions(spark, record_rows(spark, base_dir), table_root))


def survey_edit_history(spark, base_dir):
    return S.survey_edit_history(record_rows(spark, base_dir))


def flatten_submission_fields(spark, base_dir):
    return S.flatten_fields(current_records(spark, base_dir))


def repeat_group_rows(spark, base_dir):
    return S.repeat_group_rows(current_records(spark, base_dir))


def survey_tidy(spark, base_dir):
    return S.survey_tidy(current_records(spark, base_dir))


def survey_position_check(spark, base_dir):
    return S.survey_position_check(current_records(spark, base_dir))


def survey_station_counts(spark, base_dir):
    return S.survey_station_counts(survey_tidy(spark, base_dir))


def survey_taxon_resolution(spark, base_dir):
    t = Tables(spark, base_dir)
    return S.survey_taxon_resolution(survey_tidy(spark, base_dir), t.taxon_register)


def flat_survey_tidy(spark, base_dir):
    return L.flat_survey_tidy(Tables(spark, base_dir).flat_surveys)


def survey_form_schema(spark, base_dir):
    return L.survey_form_schema(Tables(spark, base_dir).flat_surveys)


def taxon_environment(spark, base_dir):
    return X.taxon_environment(survey_tidy(spark, base_dir), Tables(spark, base_dir).taxon_register)


def survey_densities(spark, base_dir):
    pages = comparison.survey_densities(survey_tidy(spark, base_dir), "pages")
    return pages.unionByName(comparison.survey_densities(flat_survey_tidy(spark, base_dir), "flat"))


def event_environment(spark, base_dir, max_days: int = 7):
    submissions = survey_tidy(spark, base_dir).unionByName(flat_survey_tidy(spark, base_dir))
    return comparison.event_environment(
        event_table(spark, base_dir), Tables(spark, base_dir).workbooks, submissions, max_days
    )


def survey_workbook_reconciliation(spark, base_dir):
    return X.survey_workbook_reconciliation(
        present(resolved_observations(spark, base_dir)),
        survey_station_counts(spark, base_dir),
        Tables(spark, base_dir).taxon_register,
    )


def survey_darwin_core(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the current submissions as Darwin Core tables; return the occurrences.

    The CSV folders ``event`` (all submissions, also those without taxon entries),
    ``occurrence`` and ``emof`` (measured header values as facts of the event, counts
    and stages as facts of the occurrence) replace those of an earlier run.
    """
    out_dir = out_dir or scratch_path(spark, "survey-darwin-core")
    rows = reliable_checkpoint(X.survey_event_rows(current_records(spark, base_dir)))
    occurrences = reliable_checkpoint(X.survey_occurrences(rows, Tables(spark, base_dir).taxon_register))
    write_csv_folder(X.survey_events(rows), f"{out_dir}/event")
    write_csv_folder(occurrences, f"{out_dir}/occurrence")
    write_csv_folder(X.survey_facts(rows), f"{out_dir}/emof")
    return occurrences


def survey_page_health(spark, base_dir):
    return S.survey_page_health(P.page_status(parsed_pages(spark, base_dir)))


def survey_offset_gaps(spark, base_dir):
    return S.survey_offset_gaps(P.page_status(parsed_pages(spark, base_dir)))


def upsert_submissions(spark: SparkSession, records: DataFrame, table_root: str) -> DataFrame:
    """Merge records into the persistent submissions table and commit it.

    The table keeps one current record per (asset_id, submission_id); a stored
    row is replaced only by a record fetched later (requested_at, then
    page_id, then record_index decide), so replaying pages in any order gives
    the same table.
    """
    incoming = S.current_records(records).select(*SUBMISSION_COLUMNS)
    existing = versioned.read_latest(spark, table_root)
    merged = incoming if existing is None else S.current_records(existing.unionByName(incoming))
    versioned.commit(spark, table_root, merged.select(*SUBMISSION_COLUMNS))
    return versioned.read_latest(spark, table_root)


SUBMISSION_COLUMNS = [
    "asset_id",
    "submission_id",
    "page_id",
    "requested_at",
    "record_index",
    "submission_time",
    "last_edited",
    "kind",
    "rec",
]


def survey_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest all landed pages: quarantine bad replies, report repeated ids,
    upsert the current submissions and write the tidy survey table.

    Outputs under ``out_dir``: ``quarantine`` (page_id, reason, ...),
    ``repeated_ids``, ``submissions`` (versioned) and ``tidy``.  Every output
    is rewritten from the same pages, so a rerun changes nothing.
    """
    out_dir = out_dir or scratch_path(spark, "survey-ingest")
    parsed = parsed_pages(spark, base_dir)
    P.quarantined_pages(parsed).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    records = P.page_record_rows(parsed)
    S.check_unique_ids(records, "warn").write.mode("overwrite").parquet(f"{out_dir}/repeated_ids")
    current = upsert_submissions(spark, records, f"{out_dir}/submissions")
    S.survey_tidy(current).write.mode("overwrite").parquet(f"{out_dir}/tidy")
    status = P.page_status(parsed)
    pages = status.groupBy("asset_id").agg(
        F.count("*").alias("pages"),
        F.count_if(F.col("reason").isNotNull()).alias("quarantined"),
    )
    recs = records.groupBy("asset_id", "submission_id").agg(F.count("*").alias("n"))
    per_asset = recs.groupBy("asset_id").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.count("*").alias("submissions"),
        F.count_if(F.col("n") > 1).alias("repeated_ids"),
    )
    zero = F.lit(0).cast("bigint")
    return pages.join(per_asset, "asset_id", "left").select(
        "asset_id",
        "pages",
        "quarantined",
        F.coalesce("records", zero).alias("records"),
        F.coalesce("submissions", zero).alias("submissions"),
        F.coalesce("repeated_ids", zero).alias("repeated_ids"),
    )


def survey_snapshot(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, snapshot: str = "current"
) -> DataFrame:
    """Store the flattened current submissions under a snapshot label.

    The snapshot folder is partitioned by label; writing replaces only this
    label's partition, so earlier snapshots stay as they were.  The result is
    read back from the written snapshot by its label alone.
    """
    out_dir = out_dir or scratch_path(spark, "survey-snapshots")
    fields = flatten_submission_fields(spark, base_dir).withColumn("snapshot", F.lit(snapshot))
    (
        fields.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot")
        .parquet(out_dir)
    )
    # Labels are text, also where they look like a date or a number.
    back = spark.read.schema(fields.schema).parquet(out_dir).filter(F.col("snapshot") == snapshot)
    return back.groupBy("snapshot", "asset_id").agg(
        F.count_distinct("submission_id").alias("submissions"), F.count("*").alias("fields")
    )
