"""Survey submissions: current versions, flattening, taxon entries and checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biotables.functions.values import iso_prefix_date
from biotables.session import reliable_checkpoint
from biotables.sources.survey_pages import field

KEY = ["asset_id", "submission_id"]
# Header fields of the tidy table: (form key, output column).
HEADER_FIELDS = [
    ("group_cruise/vessel", "vessel"),
    ("group_cruise/station", "station"),
    ("group_cruise/sampling_date", "sampling_date"),
    ("group_environment/temperature", "temperature"),
    ("group_environment/salinity", "salinity"),
    ("group_sample/Volume", "volume"),
    ("group_sample/net_type", "net_type"),
    ("group_sample/mesh_um", "mesh_um"),
    ("group_abundance/dilution", "dilution"),
]
# Register-id fields of a taxon entry, in the order they are preferred.
TAXON_ID_FIELDS = [
    "group_taxa/valid_name_cope",
    "group_taxa/valid_name_choice",
    "group_taxa/valid_name_noncope",
]
TIDY_COLUMNS = (
    KEY
    + [name for _, name in HEADER_FIELDS]
    + ["position1", "position2", "review_state", "n_sample", "count", "stage", "aphiaid"]
)


def current_records(records: DataFrame) -> DataFrame:
    """The one current record per (asset_id, submission_id): the latest fetch,
    ties to the larger page_id, then the larger record_index."""
    w = Window.partitionBy(*KEY).orderBy(
        F.desc("requested_at"), F.desc("page_id"), F.desc("record_index")
    )
    return records.withColumn("__rank", F.row_number().over(w)).filter("__rank = 1").drop("__rank")


def survey_upsert(records: DataFrame) -> DataFrame:
    cur = current_records(records)
    return cur.select(
        *KEY,
        "page_id",
        "requested_at",
        "submission_time",
        "last_edited",
        field(F.col("rec"), "group_cruise/station", F.col("kind")).alias("station"),
    )


def check_unique_ids(records: DataFrame, mode: str = "warn") -> DataFrame:
    """Submission ids seen in more than one record; mode ``fail`` raises."""
    if mode not in ("warn", "fail"):
        raise ValueError("mode must be 'warn' or 'fail'")
    repeated = (
        records.groupBy(*KEY)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("page_id").alias("pages"),
            F.count_distinct(F.struct("last_edited")).alias("versions"),
        )
        .filter(F.col("copies") > 1)
    )
    if mode == "fail" and repeated.limit(1).count() > 0:
        raise ValueError("submission ids repeat across landed pages")
    return repeated


def survey_edit_history(records: DataFrame) -> DataFrame:
    hist = records.groupBy(*KEY).agg(
        F.count("*").alias("copies"),
        F.count_distinct(F.struct("last_edited")).alias("versions"),
        F.min("requested_at").alias("first_fetched"),
        F.max("requested_at").alias("last_fetched"),
        F.max(F.col("last_edited").isNotNull()).alias("edited"),
    )
    cur = current_records(records).select(*KEY, F.col("last_edited").alias("current_last_edited"))
    return hist.join(cur, KEY)


def _is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def _non_empty(entry: Column) -> Column:
    values = F.map_values(F.try_variant_get(entry, "$", "map<string,variant>"))
    return F.coalesce(F.exists(values, lambda x: ~F.is_variant_null(x)), F.lit(False))


def _entries(current: DataFrame) -> Column:
    """Non-empty taxon entries of a record with their 0-based position."""
    taxa = F.try_variant_get(F.col("rec"), "$.group_taxa", "array<variant>")
    indexed = F.transform(taxa, lambda e, i: F.struct(i.alias("n_sample"), e.alias("e")))
    return F.filter(indexed, lambda s: _non_empty(s["e"]))


def _entry_fields(kind: Column) -> list[Column]:
    e = F.col("entry.e")
    aphia = F.coalesce(*[field(e, k, kind) for k in TAXON_ID_FIELDS])
    return [
        F.col("entry.n_sample").cast("int").alias("n_sample"),
        field(e, "group_taxa/count", kind).alias("count"),
        field(e, "group_taxa/stage", kind).alias("stage"),
        aphia.alias("aphiaid"),
    ]


def repeat_group_rows(current: DataFrame) -> DataFrame:
    """One row per non-empty taxon entry of each current record."""
    rows = current.select(*KEY, "kind", F.explode(_entries(current)).alias("entry"))
    return rows.select(*KEY, *_entry_fields(F.col("kind")))


def survey_tidy(current: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per current submission and taxon entry, with header fields; a
    submission without entries keeps one row with null entry columns.  Columns of
    ``current`` named in ``keep`` come last."""
    rec, kind = F.col("rec"), F.col("kind")
    headers = [field(rec, key, kind).alias(name) for key, name in HEADER_FIELDS]
    rows = current.select(
        *KEY,
        *keep,
        "kind",
        *headers,
        F.try_variant_get(rec, "$.position[0]", "double").alias("position1"),
        F.try_variant_get(rec, "$.position[1]", "double").alias("position2"),
        F.try_variant_get(rec, "$.review.state", "string").alias("review_state"),
        F.explode_outer(_entries(current)).alias("entry"),
    )
    return rows.select(*TIDY_COLUMNS[:-4], *_entry_fields(kind), *keep)


def position() -> list[Column]:
    """(n_values, latitude, longitude) of a record's position; null unless it has two values."""
    pos = F.try_variant_get(F.col("rec"), "$.position", "array<variant>")
    n = F.coalesce(F.size(pos), F.lit(0)).cast("int")
    lat = F.when(n == 2, F.try_variant_get(F.col("rec"), "$.position[0]", "double"))
    lon = F.when(n == 2, F.try_variant_get(F.col("rec"), "$.position[1]", "double"))
    return [n.alias("n_values"), lat.alias("latitude"), lon.alias("longitude")]


def survey_position_check(
    current: DataFrame, lat_min=30.0, lat_max=46.0, lon_min=-6.0, lon_max=36.0
) -> DataFrame:
    out = current.select(*KEY, *position())
    la, lo = F.col("latitude"), F.col("longitude")
    status = (
        F.when(F.col("n_values") == 0, "missing")
        .when(F.col("n_values") != 2, "wrong_length")
        .when(la.isNull() | lo.isNull() | (F.abs(la) > 90) | (F.abs(lo) > 180), "invalid")
        .when(~la.between(lat_min, lat_max) | ~lo.between(lon_min, lon_max), "outside_area")
        .otherwise("ok")
    )
    return out.withColumn("status", status)


PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
REGISTER_ID = r"^[0-9]+\z"


def decimal_number(text: Column) -> Column:
    """A plain decimal as a number, each comma read as a dot; null for other text."""
    dotted = F.replace(text, F.lit(","), F.lit("."))
    return F.when(dotted.rlike(PLAIN_DECIMAL), dotted.try_cast("double"))


def register_id(text: Column) -> Column:
    """A register id typed as digits only; null for other text."""
    return F.when(text.rlike(REGISTER_ID), text.try_cast("bigint"))


def station_key(station: Column) -> Column:
    """A station code without white space, in upper case."""
    return F.upper(F.regexp_replace(station, r"[\s\p{Z}]+", ""))


def survey_station_counts(tidy: DataFrame) -> DataFrame:
    rows = tidy.filter(F.col("aphiaid").isNotNull())
    value = decimal_number(F.col("count"))
    rows = rows.select(
        station_key(F.col("station")).alias("station_key"),
        iso_prefix_date(F.col("sampling_date")).alias("sampling_date"),
        "aphiaid",
        F.col("count"),
        value.alias("value"),
    )
    return rows.groupBy("station_key", "sampling_date", "aphiaid").agg(
        F.count("*").alias("n_entries"),
        F.count_if(F.col("count").isNotNull() & F.col("value").isNull()).alias("n_unparsed"),
        F.sum("value").alias("total_count"),
    )


def survey_taxon_resolution(tidy: DataFrame, register: DataFrame) -> DataFrame:
    ids = tidy.filter(F.col("aphiaid").isNotNull()).groupBy("aphiaid").agg(
        F.count("*").alias("n_entries")
    )
    a = F.col("aphiaid")
    kind = F.when(a.rlike(REGISTER_ID), "id").when(a == "other", "other").otherwise("invalid")
    ids = ids.withColumn("kind", kind).withColumn(
        "taxon_id", F.when(F.col("kind") == "id", a.try_cast("bigint"))
    )
    reg = register.select(
        F.col("taxon_id").alias("reg_id"),
        "scientific_name",
        "taxonomic_status",
        F.col("accepted_name_usage").alias("accepted_name"),
    )
    joined = ids.join(reg, ids.taxon_id == reg.reg_id, "left")
    is_id = F.col("kind") == "id"
    return joined.select(
        "aphiaid",
        "kind",
        "taxon_id",
        F.when(is_id, F.col("reg_id").isNotNull()).alias("in_register"),
        "scientific_name",
        "taxonomic_status",
        "accepted_name",
        "n_entries",
    )


def survey_page_health(status: DataFrame) -> DataFrame:
    usable = F.col("reason").isNull()
    retried = (
        status.groupBy("asset_id", "start_offset")
        .agg(F.count("*").alias("n"))
        .filter("n >= 2")
        .groupBy("asset_id")
        .agg(F.count("*").alias("retried_offsets"))
    )
    health = status.groupBy("asset_id").agg(
        F.count("*").alias("pages"),
        F.count_if(usable & (F.col("kind") == "json")).alias("json_pages"),
        F.count_if(usable & (F.col("kind") == "xml")).alias("xml_pages"),
        F.count_if(F.col("reason").isin("http_status", "content_type")).alias("failed"),
        F.count_if(F.col("reason") == "malformed").alias("malformed"),
        F.coalesce(F.sum(F.when(usable, F.col("n_records"))), F.lit(0)).cast("bigint").alias("records"),
        F.max(F.when(usable & (F.col("kind") == "json"), F.col("reported_total"))).alias(
            "reported_total"
        ),
    )
    return health.join(retried, "asset_id", "left").withColumn(
        "retried_offsets", F.coalesce("retried_offsets", F.lit(0)).cast("bigint")
    )


def survey_offset_gaps(status: DataFrame) -> DataFrame:
    """Offsets in 0..total-1 that no usable page covers, as maximal runs."""
    health = survey_page_health(status).select("asset_id", F.col("reported_total").alias("total"))
    covered = (
        status.filter(F.col("reason").isNull() & (F.col("n_records") > 0))
        .select(
            "asset_id",
            F.col("start_offset").alias("s"),
            (F.col("start_offset") + F.col("n_records") - 1).alias("e"),
        )
        .join(health.filter(F.col("total").isNotNull()), "asset_id")
        .filter((F.col("s") <= F.col("total") - 1) & (F.col("e") >= 0))
    )
    w = Window.partitionBy("asset_id").orderBy("s", "e").rowsBetween(Window.unboundedPreceding, -1)
    runs = covered.withColumn("reach", F.coalesce(F.max("e").over(w), F.lit(-1)))
    inner = runs.filter(F.col("s") > F.col("reach") + 1).select(
        "asset_id", (F.col("reach") + 1).alias("gap_start"), (F.col("s") - 1).alias("gap_end")
    )
    ends = health.filter(F.col("total").isNotNull()).join(
        covered.groupBy("asset_id").agg(F.max("e").alias("last")), "asset_id", "left"
    )
    tail = ends.select(
        "asset_id",
        (F.coalesce("last", F.lit(-1)) + 1).alias("gap_start"),
        (F.col("total") - 1).alias("gap_end"),
    ).filter(F.col("gap_start") <= F.col("gap_end"))
    gaps = inner.unionByName(tail).select(
        "asset_id",
        F.col("gap_start").cast("bigint"),
        F.col("gap_end").cast("bigint"),
    )
    return gaps.withColumn("gap_size", F.col("gap_end") - F.col("gap_start") + 1)


def _scalar_text(v: Column) -> Column:
    """A scalar as text; whole numbers written with an exponent lose their ``.0``."""
    text = F.try_variant_get(v, "$", "string")
    return F.when(F.schema_of_variant(v) == "DOUBLE", F.regexp_replace(text, r"\.0\z", "")).otherwise(text)


def flatten_fields(current: DataFrame) -> DataFrame:
    """Every leaf of each current record as (asset_id, submission_id, field, value).

    Objects extend the path with ``.key``; lists of scalars number their
    elements ``k1, k2, ...``; lists of objects ``k.0, k.1, ...``; empty lists
    and objects give nothing.  Values are text (null stays null).  The record
    tree is walked one level per round; each round is checkpointed.
    """
    top = current.select(
        *KEY,
        F.explode(F.try_variant_get(F.col("rec"), "$", "map<string,variant>")).alias("key", "v"),
    ).select(
        *KEY,
        F.when(F.col("key") == "_id", F.lit("submission_id")).otherwise(F.col("key")).alias("path"),
        "v",
    )
    nodes = reliable_checkpoint(top)
    leaves = []
    while True:
        obj = F.try_variant_get(F.col("v"), "$", "map<string,variant>")
        arr = F.try_variant_get(F.col("v"), "$", "array<variant>")
        leaves.append(
            nodes.filter(obj.isNull() & arr.isNull()).select(
                *KEY, F.col("path").alias("field"), _scalar_text(F.col("v")).alias("value")
            )
        )
        from_objects = nodes.filter(obj.isNotNull()).select(
            *KEY, "path", F.explode(obj).alias("key", "child")
        ).select(*KEY, F.concat_ws(".", "path", "key").alias("path"), F.col("child").alias("v"))
        from_lists = nodes.filter(arr.isNotNull()).select(
            *KEY, "path", F.posexplode(arr).alias("i", "child")
        ).select(
            *KEY,
            F.when(
                _is_object(F.col("child")), F.concat_ws(".", "path", F.col("i").cast("string"))
            )
            .otherwise(F.concat(F.col("path"), (F.col("i") + 1).cast("string")))
            .alias("path"),
            F.col("child").alias("v"),
        )
        nodes = reliable_checkpoint(from_objects.unionByName(from_lists))
        if nodes.limit(1).count() == 0:
            out = leaves[0]
            for part in leaves[1:]:
                out = out.unionByName(part)
            return out
