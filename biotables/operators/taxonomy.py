"""Taxon names: cleaning, lookup keys, register matching and resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biotables.functions import names as N
from biotables.operators import cells as C
from biotables.operators.fuzzy import within_distance
from biotables.operators.graph import connected_components
from biotables.operators.manifest import BY_DATE

TAXA_HEADER = "TAXA"


def taxa_texts(cells: DataFrame) -> DataFrame:
    """Distinct cell texts under the header ``TAXA`` (null included)."""
    return (
        cells.filter(F.col("header") == TAXA_HEADER)
        .select(F.col("cell").alias("original_name"))
        .distinct()
    )


def standardize_names(names: DataFrame, column: str = "original_name") -> DataFrame:
    """(original_name, genus_species) for each name."""
    return names.select(
        F.col(column).alias("original_name"),
        N.standardize_name(F.col(column)).alias("genus_species"),
    )


def taxon_match_keys(names: DataFrame, column: str = "original_name") -> DataFrame:
    """Genus, species and register lookup key of each name."""
    std = standardize_names(names, column)
    gs = F.col("genus_species")
    genus, species = N.genus_part(gs), N.species_part(gs)
    return std.select(
        "original_name",
        "genus_species",
        genus.alias("genus"),
        species.alias("species"),
        N.match_key(genus, species, F.col("original_name")).alias("match_key"),
    )


def identification_level(names: DataFrame, column: str = "original_name") -> DataFrame:
    return names.select(
        F.col(column).alias("original_name"),
        N.identification_level(F.col(column)).alias("level"),
    )


def standardization_summary(names: DataFrame) -> DataFrame:
    """Distinct names before and after standardization (null counted once)."""
    return standardize_names(names).agg(
        F.count_distinct(F.struct("original_name")).alias("original_taxa"),
        F.count_distinct(F.struct("genus_species")).alias("standardized_taxa"),
    )


def match_taxa(keys: DataFrame, register: DataFrame, max_distance: int = 2, prefix: int = 2) -> DataFrame:
    """Register candidates of every distinct non-null key.

    A key's exact candidates are the rows whose name equals it ignoring case
    (distance 0).  A key without one gets the rows that share its first
    ``prefix`` lowercased characters and lie within ``max_distance`` edits of
    it (in characters, on lowercased text).  Candidates rank by distance, then
    taxon_id; a key without any gets one row of nulls.
    """
    k = keys.select("match_key").filter(F.col("match_key").isNotNull()).distinct()
    k = k.withColumn("key_lc", F.lower("match_key"))
    reg = register.select(
        "taxon_id",
        "scientific_name",
        "taxonomic_status",
        F.lower("scientific_name").alias("name_lc"),
    )
    exact = k.join(reg, k.key_lc == reg.name_lc).select(
        "match_key", "taxon_id", "scientific_name", "taxonomic_status", F.lit(0).alias("distance")
    )
    pending = k.join(exact.select("match_key"), "match_key", "left_anti")
    # A name has a hundred variants and more, so only the names themselves are compared.
    near = within_distance(
        pending,
        "key_lc",
        reg.select("name_lc").distinct(),
        "name_lc",
        max_distance,
        block=[(F.substring("key_lc", 1, prefix), F.substring("name_lc", 1, prefix))],
    )
    fuzzy = near.join(reg, "name_lc").select("match_key", "taxon_id", "scientific_name", "taxonomic_status", "distance")
    candidates = exact.unionByName(fuzzy)
    ranked = candidates.withColumn(
        "candidate_rank",
        F.row_number().over(Window.partitionBy("match_key").orderBy("distance", "taxon_id")),
    )
    out = k.select("match_key").join(ranked, "match_key", "left")
    return out.select(
        "match_key",
        F.col("candidate_rank").cast("int").alias("candidate_rank"),
        "taxon_id",
        "scientific_name",
        "taxonomic_status",
        F.col("distance").cast("int").alias("distance"),
    )


RESOLVED_COLUMNS = [
    "match_key",
    "taxon_id",
    "scientificName",
    "taxonomicStatus",
    "acceptedTaxonID",
    "acceptedNameUsage",
    "scientificNameID",
    "kingdom",
    "phylum",
    "class",
    "order",
    "family",
    "genus",
    "specificEpithet",
]


def resolve_accepted_names(matches: DataFrame, register: DataFrame) -> DataFrame:
    """Best candidate of each key with its accepted record (one link followed)."""
    best = matches.filter(
        (F.col("candidate_rank") == 1) | F.col("candidate_rank").isNull()
    ).select("match_key", "taxon_id", "scientific_name", "taxonomic_status")
    links = register.select("taxon_id", "accepted_taxon_id")
    accepted = register.select(
        F.col("taxon_id").alias("acc_id"),
        F.col("scientific_name").alias("acceptedNameUsage"),
        F.col("scientific_name_id").alias("scientificNameID"),
        "kingdom",
        "phylum",
        F.col("class_name").alias("class"),
        F.col("order_name").alias("order"),
        "family",
        "genus",
        F.col("specific_epithet").alias("specificEpithet"),
    )
    return (
        best.join(links, "taxon_id", "left")
        .join(accepted, F.col("accepted_taxon_id") == F.col("acc_id"), "left")
        .select(
            "match_key",
            "taxon_id",
            F.col("scientific_name").alias("scientificName"),
            F.col("taxonomic_status").alias("taxonomicStatus"),
            F.col("acc_id").alias("acceptedTaxonID"),
            *RESOLVED_COLUMNS[5:],
        )
    )


def name_resolution(names: DataFrame, register: DataFrame, column: str = "original_name") -> DataFrame:
    """original_name -> match_key and its resolved register record."""
    keys = taxon_match_keys(names, column)
    resolved = resolve_accepted_names(match_taxa(keys, register), register)
    return keys.select("original_name", "match_key").join(resolved, "match_key", "left")


UPPER_RANKS = ["phylum", "class_name", "order_name", "family"]


def accepted_records(register: DataFrame) -> DataFrame:
    """Every register row (taxon_id, scientific_name, accepted_taxon_id) with its
    accepted record, found by one link, as struct ``accepted`` (null if none)."""
    accepted = register.select(
        F.col("taxon_id").alias("acc_id"),
        F.struct("taxon_id", "scientific_name", "taxonomic_status", *UPPER_RANKS).alias("accepted"),
    )
    rows = register.select("taxon_id", "scientific_name", "accepted_taxon_id")
    return rows.join(accepted, F.col("accepted_taxon_id") == F.col("acc_id"), "left").drop("acc_id")


def register_hierarchy_gaps(register: DataFrame) -> DataFrame:
    """Register rows whose accepted record lacks upper ranks, or is missing itself.

    ``missing_ranks`` lists them from phylum down; without an accepted record all
    of them are missing.
    """
    missing = F.array_compact(
        F.array(*[F.when(F.col(f"accepted.{rank}").isNull(), F.lit(rank)) for rank in UPPER_RANKS])
    )
    return (
        accepted_records(register)
        .withColumn("missing_ranks", missing)
        .filter(F.size("missing_ranks") > 0)
        .select(
            "taxon_id",
            "scientific_name",
            "accepted_taxon_id",
            F.col("accepted.taxonomic_status").alias("accepted_status"),
            "missing_ranks",
            F.array_contains("missing_ranks", "family").alias("family_missing"),
        )
    )


def register_duplicate_names(register: DataFrame) -> DataFrame:
    """Register names carried by two or more taxon ids."""
    return (
        register.groupBy("scientific_name")
        .agg(
            F.count("*").alias("n_ids"),
            F.sort_array(F.collect_list("taxon_id")).alias("taxon_ids"),
            F.count_if(F.col("taxonomic_status") == "accepted").alias("n_accepted"),
            F.sort_array(F.collect_set("taxonomic_status")).alias("statuses"),
        )
        .filter(F.col("n_ids") >= 2)
    )


def resolve_synonym_chains(register: DataFrame) -> DataFrame:
    """Follow each taxon's accepted-name links to the end of the chain.

    outcome: accepted (points to itself), resolved (reaches a self-pointing
    row after one or more moves), unresolved (meets a null or unknown link) or
    cycle (a row repeats first).  hops counts the moves made.

    Every open walk advances one link per round; the rows visited so far travel
    with the walk, so a repeat is seen the moment it happens.
    """
    from biotables.session import reliable_checkpoint

    links = register.select(
        F.col("taxon_id").alias("at"), F.col("accepted_taxon_id").alias("next")
    ).dropDuplicates(["at"])
    walks = register.select(
        "taxon_id",
        F.col("taxon_id").alias("at"),
        F.array("taxon_id").alias("seen"),
        F.lit(0).alias("hops"),
    )
    done_parts = []
    while True:
        step = walks.join(links, "at", "left")
        known = links.select(F.col("at").alias("next_row"))
        step = step.join(known, step.next == known.next_row, "left")
        outcome = (
            F.when(F.col("next") == F.col("at"), F.lit("end"))
            .when(F.col("next").isNull() | F.col("next_row").isNull(), F.lit("unresolved"))
            .when(F.array_contains("seen", F.col("next")), F.lit("cycle"))
        )
        step = reliable_checkpoint(step.withColumn("state", outcome))
        finished = step.filter(F.col("state").isNotNull()).select(
            "taxon_id",
            F.when(F.col("state") == "end", F.col("at")).alias("final_taxon_id"),
            F.when(F.col("state") == "cycle", F.col("hops") + 1)
            .otherwise(F.col("hops"))
            .cast("int")
            .alias("hops"),
            F.when(F.col("state") == "end", F.when(F.col("hops") == 0, "accepted").otherwise("resolved"))
            .otherwise(F.col("state"))
            .alias("outcome"),
        )
        done_parts.append(finished)
        walks = step.filter(F.col("state").isNull()).select(
            "taxon_id",
            F.col("next").alias("at"),
            F.array_append("seen", F.col("next")).alias("seen"),
            (F.col("hops") + 1).alias("hops"),
        )
        if walks.limit(1).count() == 0:
            out = done_parts[0]
            for part in done_parts[1:]:
                out = out.unionByName(part)
            return out


def match_key_subgenus(cells: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Lookup keys built from a workbook's own genus/subgenus column."""
    desc = C.matrix_descriptors(cells, workbooks).select("genus_subgenus", "taxa").distinct()
    keys = taxon_match_keys(desc.select(F.col("taxa").alias("original_name")).distinct()).select(
        F.col("original_name").alias("k_taxa"), "species", F.col("match_key").alias("parsed_key")
    )
    joined = desc.join(keys, desc.taxa.eqNullSafe(keys.k_taxa), "left")
    gsub = F.col("genus_subgenus")
    key = (
        F.when(gsub.isNull(), F.col("parsed_key"))
        .when(F.col("species").isNull(), gsub)
        .otherwise(F.concat(gsub, F.lit(" "), F.col("species")))
    )
    return joined.select("genus_subgenus", "taxa", "species", key.alias("match_key"))


def unmatched_names_report(cells: DataFrame, register: DataFrame) -> DataFrame:
    """Names whose key has no exact register match, with best guess and spread."""
    texts = taxa_texts(cells)
    keys = taxon_match_keys(texts)
    matches = match_taxa(keys, register)
    best = matches.filter(F.col("candidate_rank") == 1).select(
        "match_key",
        F.col("scientific_name").alias("best_name"),
        F.col("distance").alias("best_distance"),
    )
    exact_keys = matches.filter(F.col("distance") == 0).select("match_key").distinct()
    unmatched = keys.join(exact_keys, "match_key", "left_anti").select("original_name", "match_key")
    spread = (
        cells.filter(F.col("header") == TAXA_HEADER)
        .select("workbook", "sheet_row", F.col("cell").alias("name"))
        .distinct()
        .groupBy("name")
        .agg(
            F.count_distinct("workbook").alias("n_workbooks"),
            F.count("*").alias("n_rows"),
        )
    )
    return (
        unmatched.join(best, "match_key", "left")
        .join(spread, unmatched.original_name.eqNullSafe(spread.name), "left")
        .select(
            "original_name",
            "match_key",
            "best_name",
            "best_distance",
            F.coalesce("n_workbooks", F.lit(0)).cast("bigint").alias("n_workbooks"),
            F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        )
    )


def name_variant_clusters(keys: DataFrame) -> DataFrame:
    """Keys linked by chains of one-edit spelling variants (lowercased)."""
    nodes = keys.select("match_key").filter(F.col("match_key").isNotNull()).distinct()
    lc = nodes.withColumn("lc", F.lower("match_key"))
    pairs = within_distance(
        lc.select(F.col("match_key").alias("a"), F.col("lc").alias("a_lc")),
        "a_lc",
        lc.select(F.col("match_key").alias("b"), F.col("lc").alias("b_lc")),
        "b_lc",
        1,
    ).filter(F.col("a") < F.col("b"))
    comps = connected_components(
        nodes.select(F.col("match_key").alias("node")),
        pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")),
    )
    sizes = comps.groupBy("component").agg(F.count("*").alias("cluster_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("match_key"), F.col("component").alias("cluster_id"), "cluster_size"
    )


__all__ = [
    "BY_DATE",
    "taxa_texts",
    "standardize_names",
    "taxon_match_keys",
    "identification_level",
    "standardization_summary",
    "match_taxa",
    "resolve_accepted_names",
    "name_resolution",
    "register_duplicate_names",
    "resolve_synonym_chains",
    "match_key_subgenus",
    "unmatched_names_report",
    "name_variant_clusters",
]
