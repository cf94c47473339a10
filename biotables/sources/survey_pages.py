"""Landed replies of the offset-paged form-submission API.

Each landed reply is one row (page).  A page is usable when the service
answered 200 with a JSON object holding a ``results`` array, or with an XML
document whose ``results`` element can be read.  Other pages are set aside
with a reason.  Records of usable pages come out as Variant values, so forms
whose fields change over time need no fixed schema.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from biotables.sources.xml_records import page_records as xml_page_records

JSON_TYPE = "application/json"
XML_TYPE = "application/xml"

PAGE_COLUMNS = [
    "page_id",
    "asset_id",
    "start_offset",
    "page_limit",
    "requested_at",
    "http_status",
    "content_type",
]

_XML_RESULT = T.StructType(
    [
        T.StructField("parsed", T.BooleanType()),
        T.StructField("total", T.LongType()),
        T.StructField("records", T.ArrayType(T.StringType())),
    ]
)


@F.pandas_udf(_XML_RESULT)
def _xml_pages(bodies: pd.Series) -> pd.DataFrame:
    rows = [xml_page_records(b) for b in bodies]
    return pd.DataFrame(
        {
            "parsed": [r[0] for r in rows],
            "total": pd.array([r[1] for r in rows], dtype="Int64"),
            "records": [r[2] for r in rows],
        }
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """One row per page with kind, quarantine reason, reported total and records.

    kind is ``json`` or ``xml`` for usable pages; reason is ``http_status``,
    ``content_type`` or ``malformed`` for the others (null when usable);
    records is the page's array of Variant records (null when unusable).
    """
    ok = F.col("http_status") == 200
    is_json = F.col("content_type").startswith(JSON_TYPE)
    is_xml = F.col("content_type").startswith(XML_TYPE)
    base = pages.select(*PAGE_COLUMNS, "body")

    js = base.filter(ok & is_json)
    doc = F.try_parse_json("body")
    js = js.select(
        *PAGE_COLUMNS,
        F.try_variant_get(doc, "$.results", "array<variant>").alias("records"),
        F.try_variant_get(doc, "$.count", "bigint").alias("reported_total"),
    ).withColumn("kind", F.lit("json"))

    xml = base.filter(ok & is_xml).withColumn("x", _xml_pages("body"))
    xml = xml.select(
        *PAGE_COLUMNS,
        F.when(
            F.col("x.parsed"), F.transform("x.records", lambda r: F.parse_json(r))
        ).alias("records"),
        F.when(F.col("x.parsed"), F.col("x.total")).alias("reported_total"),
    ).withColumn("kind", F.lit("xml"))

    other = base.filter(~(ok & (is_json | is_xml))).select(
        *PAGE_COLUMNS,
        F.lit(None).cast("array<variant>").alias("records"),
        F.lit(None).cast("bigint").alias("reported_total"),
        F.lit(None).cast("string").alias("kind"),
    )
    parsed = js.unionByName(xml).unionByName(other)
    reason = (
        F.when(~ok, F.lit("http_status"))
        .when(~(is_json | is_xml), F.lit("content_type"))
        .when(F.col("records").isNull(), F.lit("malformed"))
    )
    return parsed.withColumn("reason", reason).withColumn(
        "kind", F.when(F.col("reason").isNull(), F.col("kind"))
    ).withColumn("n_records", F.when(F.col("reason").isNull(), F.size("records")))


def page_status(parsed: DataFrame) -> DataFrame:
    """Page-level facts without the records."""
    return parsed.drop("records")


def quarantined_pages(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select(
        "page_id", "asset_id", "start_offset", "requested_at", "http_status", "content_type", "reason"
    )


def field(rec: Column, key: str, kind: Column, cast: str = "string") -> Column:
    """A record field by its form key; XML records name it by its last segment."""
    last = key.rsplit("/", 1)[-1]
    return F.when(
        kind == "xml", F.try_variant_get(rec, f"$['{last}']", cast)
    ).otherwise(F.try_variant_get(rec, f"$['{key}']", cast))


def page_record_rows(parsed: DataFrame) -> DataFrame:
    """One row per record of every usable page, repeats across pages kept."""
    usable = parsed.filter(F.col("reason").isNull())
    rows = usable.select(
        "page_id",
        "asset_id",
        "start_offset",
        "requested_at",
        "kind",
        F.posexplode("records").alias("record_index", "rec"),
    )
    rec, kind = F.col("rec"), F.col("kind")
    taxa = F.try_variant_get(rec, "$.group_taxa", "array<variant>")
    return rows.select(
        "page_id",
        "asset_id",
        "requested_at",
        F.col("record_index").cast("int").alias("record_index"),
        F.try_variant_get(rec, "$._id", "bigint").alias("submission_id"),
        F.try_variant_get(rec, "$._submission_time", "string")
        .try_cast("timestamp_ntz")
        .alias("submission_time"),
        F.try_variant_get(rec, "$._last_edited", "string")
        .try_cast("timestamp_ntz")
        .alias("last_edited"),
        F.when(taxa.isNotNull(), F.size(taxa)).cast("int").alias("n_taxa"),
        "kind",
        "start_offset",
        "rec",
    )


DECODED_COLUMNS = [
    "page_id",
    "asset_id",
    "requested_at",
    "record_index",
    "submission_id",
    "submission_time",
    "last_edited",
    "n_taxa",
]


def decoded_pages(parsed: DataFrame, kind: str) -> DataFrame:
    """Records of the usable pages of one kind (``json`` or ``xml``)."""
    return page_record_rows(parsed).filter(F.col("kind") == kind).select(*DECODED_COLUMNS)
