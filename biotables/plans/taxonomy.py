"""Jobs over taxon names and the taxonomic register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from biotables.operators import taxonomy as T
from biotables.session import Tables


def standardize_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.standardize_names(T.taxa_texts(Tables(spark, base_dir).sheet_cells))


def taxon_match_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.taxon_match_keys(T.taxa_texts(Tables(spark, base_dir).sheet_cells))


def identification_level(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.identification_level(T.taxa_texts(Tables(spark, base_dir).sheet_cells))


def standardization_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.standardization_summary(T.taxa_texts(Tables(spark, base_dir).sheet_cells))


def match_taxa(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return T.match_taxa(T.taxon_match_keys(T.taxa_texts(t.sheet_cells)), t.taxon_register)


def resolve_accepted_names(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return T.resolve_accepted_names(match_taxa(spark, base_dir), t.taxon_register)


def resolve_synonym_chains(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.resolve_synonym_chains(Tables(spark, base_dir).taxon_register)


def register_duplicate_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.register_duplicate_names(Tables(spark, base_dir).taxon_register)


def register_hierarchy_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.register_hierarchy_gaps(Tables(spark, base_dir).taxon_register)


def match_key_subgenus(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return T.match_key_subgenus(t.sheet_cells, t.workbooks)


def unmatched_names_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return T.unmatched_names_report(t.sheet_cells, t.taxon_register)


def name_variant_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.name_variant_clusters(taxon_match_keys(spark, base_dir))
