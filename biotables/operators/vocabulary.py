"""Local terms (stages, units, nets, fixatives) against a controlled vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biotables.operators.fuzzy import within_distance

# Which vocabulary kind a measurement's value is looked up in.
VALUE_KIND = {"lifeStage": "stage", "net": "net", "fixative": "fixative"}


def preferred_terms(vocabulary: DataFrame) -> DataFrame:
    """One mapping per (term_kind, local_term): the smallest preferred term,
    then the smallest URI, nulls last."""
    w = Window.partitionBy("term_kind", "local_term").orderBy(
        F.asc("preferred_term"), F.asc_nulls_last("term_uri")
    )
    return (
        vocabulary.withColumn("__r", F.row_number().over(w))
        .filter("__r = 1")
        .select("term_kind", "local_term", "preferred_term", "term_uri")
    )


def map_vocabulary(emof: DataFrame, vocabulary: DataFrame) -> DataFrame:
    terms = preferred_terms(vocabulary)
    kind = F.create_map(*[x for k, v in VALUE_KIND.items() for x in (F.lit(k), F.lit(v))])
    rows = emof.withColumn("value_kind", F.try_element_at(kind, F.col("measurementType")))
    values = terms.select(
        F.col("term_kind").alias("v_kind"),
        F.col("local_term").alias("v_local"),
        F.col("preferred_term").alias("value_term"),
        F.col("term_uri").alias("value_uri"),
    )
    units = terms.filter(F.col("term_kind") == "unit").select(
        F.col("local_term").alias("u_local"),
        F.col("preferred_term").alias("unit_term"),
        F.col("term_uri").alias("unit_uri"),
    )
    joined = rows.join(
        values,
        (rows.value_kind == values.v_kind) & (rows.measurementValue == values.v_local),
        "left",
    ).join(units, rows.measurementUnit == units.u_local, "left")
    return joined.select(
        "workbook",
        "occurrenceID",
        "measurementType",
        "measurementValue",
        "measurementUnit",
        "value_term",
        "value_uri",
        "unit_term",
        "unit_uri",
    )


def vocabulary_conflicts(vocabulary: DataFrame) -> DataFrame:
    pairs = vocabulary.select("term_kind", "local_term", "preferred_term", "term_uri").distinct()
    return (
        pairs.groupBy("term_kind", "local_term")
        .agg(
            F.count("*").alias("n_mappings"),
            F.min("preferred_term").alias("first_term"),
            F.max("preferred_term").alias("last_term"),
        )
        .filter(F.col("n_mappings") >= 2)
    )


def normalized_term(c):
    """Lower case, no punctuation, single spaces, no plural s: 'Adults ' -> 'adult'."""
    s = F.lower(c)
    s = F.regexp_replace(s, r"[^\p{L}\p{N}]+", " ")
    s = F.trim(F.regexp_replace(s, r"\s+", " "))
    return F.regexp_replace(s, r"(?<=[a-z]{3})s\b", "")


def suggest_terms(used: DataFrame, vocabulary: DataFrame, max_distance: int = 2) -> DataFrame:
    """Preferred terms suggested for used local texts missing from the vocabulary.

    ``used`` has (term_kind, local_term, n_uses).  A text whose normalised form
    equals that of a mapped local term takes its preferred term (method
    ``normalized``); otherwise the mapped terms within ``max_distance`` edits of
    the normalised form are candidates and the nearest wins (method
    ``edit_distance``; ties to the smaller preferred term).  Texts without a
    candidate are listed with null suggestions.
    """
    terms = preferred_terms(vocabulary).withColumn("norm", normalized_term(F.col("local_term")))
    missing = used.join(terms.select("term_kind", "local_term"), ["term_kind", "local_term"], "left_anti")
    missing = missing.withColumn("norm", normalized_term(F.col("local_term")))
    known = terms.select(
        F.col("term_kind").alias("k_kind"),
        F.col("norm").alias("k_norm"),
        F.col("preferred_term"),
        F.col("term_uri"),
    )
    near = within_distance(
        missing.select("term_kind", "local_term", "norm"),
        "norm",
        known,
        "k_norm",
        max_distance,
    ).filter(F.col("term_kind") == F.col("k_kind"))
    w = Window.partitionBy("term_kind", "local_term").orderBy("distance", "preferred_term", "term_uri")
    best = (
        near.withColumn("__r", F.row_number().over(w))
        .filter("__r = 1")
        .select(
            "term_kind",
            "local_term",
            F.col("preferred_term").alias("suggested_term"),
            F.col("term_uri").alias("suggested_uri"),
            F.when(F.col("distance") == 0, "normalized").otherwise("edit_distance").alias("method"),
            F.col("distance").cast("int").alias("distance"),
        )
    )
    return missing.drop("norm").join(best, ["term_kind", "local_term"], "left")
