"""The offset-paged form-submission API as a partitioned Spark data source.

``spark.read.format("survey_api")`` returns the landed replies (one row per
page).  Each page of each form is one input partition, so pages are fetched
in parallel; the number of pages comes from the service's reported total,
read from a first probe of each form.  A failing page is retried and then
fails its task, rather than ending the scan with partial data.

Options:
  url        base address, such as ``https://host``; ``file:///folder`` reads
             replies stored as ``<folder>/<asset>/<start>.json`` instead.
  assets     comma-separated form ids.
  page_limit records per page (default 30000).
  format     ``json`` (default) or ``xml``.
  username, password  basic-auth credentials (never written to the rows).
  retries    attempts per page (default 3).
"""

from __future__ import annotations

import base64
import datetime as dt
import json
import time
import urllib.request
import zlib

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_SCHEMA = (
    "page_id bigint, asset_id string, start_offset bigint, page_limit int, "
    "requested_at timestamp_ntz, http_status int, content_type string, body string"
)


class PageRequest(InputPartition):
    def __init__(self, asset: str, start: int):
        super().__init__(value=None)
        self.asset = asset
        self.start = start


def page_url(base: str, asset: str, fmt: str, limit: int, start: int) -> str:
    return f"{base.rstrip('/')}/api/v2/assets/{asset}/data.{fmt}?limit={limit}&start={start}"


def fetch(options: dict, asset: str, start: int) -> tuple[int, str, str]:
    """(http status, content type, body) of one page."""
    base = options["url"]
    fmt = options.get("format", "json")
    limit = int(options.get("page_limit", 30000))
    if base.startswith("file://"):
        path = f"{base[len('file://'):].rstrip('/')}/{asset}/{start}.{fmt}"
        try:
            with open(path, encoding="utf-8") as fh:
                return 200, f"application/{fmt}", fh.read()
        except FileNotFoundError:
            return 404, "text/plain", ""
    req = urllib.request.Request(page_url(base, asset, fmt, limit, start))
    if options.get("username"):
        token = base64.b64encode(f"{options['username']}:{options.get('password', '')}".encode())
        req.add_header("Authorization", "Basic " + token.decode())
    try:
        with urllib.request.urlopen(req, timeout=float(options.get("timeout", 60))) as resp:
            return resp.status, resp.headers.get("Content-Type", ""), resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.headers.get("Content-Type", "") if err.headers else "", ""


def fetch_with_retries(options: dict, asset: str, start: int) -> tuple[int, str, str]:
    attempts = int(options.get("retries", 3))
    fmt = options.get("format", "json")
    last = None
    for attempt in range(attempts):
        status, ctype, body = fetch(options, asset, start)
        if status == 200 and ctype.startswith(f"application/{fmt}"):
            return status, ctype, body
        last = (status, ctype)
        time.sleep(min(2**attempt, 30) * float(options.get("backoff", 1.0)))
    raise RuntimeError(f"page {asset}@{start} failed after {attempts} attempts: {last}")


def reported_total(body: str, fmt: str) -> int:
    if fmt == "json":
        return int(json.loads(body)["count"])
    import xml.etree.ElementTree as ET

    return int(ET.fromstring(body).findtext("count"))


class SurveyApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)

    def partitions(self):
        limit = int(self.options.get("page_limit", 30000))
        fmt = self.options.get("format", "json")
        parts = []
        for asset in [a for a in self.options["assets"].split(",") if a]:
            _, _, body = fetch_with_retries(self.options, asset, 0)
            total = reported_total(body, fmt)
            # Offsets up to the total itself: the last page is short or empty.
            parts += [PageRequest(asset, start) for start in range(0, total + 1, limit)]
        return parts

    def read(self, partition: PageRequest):
        status, ctype, body = fetch_with_retries(self.options, partition.asset, partition.start)
        page_id = ((zlib.crc32(partition.asset.encode()) & 0x7FFFFFFF) << 32) | partition.start
        yield (
            page_id,
            partition.asset,
            partition.start,
            int(self.options.get("page_limit", 30000)),
            dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
            status,
            ctype,
            body,
        )


class SurveyApiDataSource(DataSource):
    @classmethod
    def name(cls):
        return "survey_api"

    def schema(self):
        return PAGE_SCHEMA

    def reader(self, schema):
        return SurveyApiReader(self.options)


def register(spark) -> None:
    from biotables.session import ship_package

    ship_package(spark)
    spark.dataSource.register(SurveyApiDataSource)
