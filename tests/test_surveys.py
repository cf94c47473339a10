import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from biotables.operators import surveys as S
from biotables.session import ship_package
from biotables.sources import survey_pages as P
from tests.builders import PAGES

# A made-up form submission page: two records, one with three taxon entries
# (the second one empty), one without any.
RECORDS = [
    {"_id": 1, "group_cruise/vessel": "V1", "group_sample/Volume": "12.5",
     "position": [40.81, 14.25], "tags": [], "review": {"state": "ok"},
     "group_taxa": [
         {"group_taxa/is_copepod": "yes", "group_taxa/order_group": "o1",
          "group_taxa/valid_name_cope": "104689", "group_taxa/valid_name_choice": "2",
          "group_taxa/count": "7"},
         {"group_taxa/count": None},
         {"group_taxa/is_copepod": "no", "group_taxa/class_group": "c1",
          "group_taxa/valid_name_noncope": "3", "group_taxa/count": "4"}]},
    {"_id": 2, "group_cruise/vessel": "V2"},
]
XML_BODY = (
    "<root><count>2</count><results>"
    "<item><_id>1</_id><vessel>V1</vessel><Volume>12.5</Volume><position>40.81</position>"
    "<position>14.25</position><review><state>ok</state></review>"
    "<group_taxa><is_copepod>yes</is_copepod><valid_name_cope>104689</valid_name_cope>"
    "<valid_name_choice>2</valid_name_choice><count>7</count></group_taxa>"
    "<group_taxa><count/></group_taxa>"
    "<group_taxa><valid_name_noncope>3</valid_name_noncope><count>4</count></group_taxa></item>"
    "<item><_id>2</_id><vessel>V2</vessel></item>"
    "</results></root>"
)
T0 = dt.datetime(2025, 1, 10, 6, 0, 0)


def page(pid, asset, start, when, body, status=200, ctype="application/json", limit=2):
    return (pid, asset, start, limit, when, status, ctype, body)


def json_body(records, count=2):
    return json.dumps({"count": count, "next": None, "previous": None, "results": records})


@pytest.fixture
def parsed(spark):
    ship_package(spark)
    pages = [
        page(1, "A", 0, T0, json_body(RECORDS)),
        page(2, "A", 2, T0, json_body([])),
        page(3, "X", 0, T0, XML_BODY, ctype="application/xml"),
        page(4, "A", 0, T0, "<html>502</html>", status=502, ctype="text/html; charset=utf-8"),
        page(5, "A", 2, T0, '{"count": 2, "results": [{"_id": 9', ctype="application/json"),
        page(6, "X", 2, T0, "<root><results><item>", ctype="application/xml"),
    ]
    return P.parse_pages(spark.createDataFrame(pages, PAGES))


def tidy_rows(df):
    return sorted(
        (r.asset_id, r.submission_id, r.vessel, r.volume, r.n_sample, r["count"], r.aphiaid,
         r.position1, r.position2, r.review_state)
        for r in df.collect()
    )


def test_page_classification(parsed):
    status = {r.page_id: (r.kind, r.reason, r.n_records) for r in P.page_status(parsed).collect()}
    assert status == {
        1: ("json", None, 2), 2: ("json", None, 0), 3: ("xml", None, 2),
        4: (None, "http_status", None), 5: (None, "malformed", None), 6: (None, "malformed", None),
    }


def test_tidy_table_from_json_and_xml(parsed):
    current = S.current_records(P.page_record_rows(parsed))
    rows = tidy_rows(S.survey_tidy(current))
    for asset in ("A", "X"):
        assert [r[1:] for r in rows if r[0] == asset] == [
            (1, "V1", "12.5", 0, "7", "104689", 40.81, 14.25, "ok"),
            (1, "V1", "12.5", 2, "4", "3", 40.81, 14.25, "ok"),
            (2, "V2", None, None, None, None, None, None, None),
        ]


def test_flat_fields(parsed):
    current = S.current_records(P.page_record_rows(parsed)).filter(F.col("asset_id") == "A")
    fields = {(r.submission_id, r.field): r.value for r in S.flatten_fields(current).collect()}
    assert fields[(1, "submission_id")] == "1"
    assert fields[(1, "position1")] == "40.81" and fields[(1, "position2")] == "14.25"
    assert fields[(1, "review.state")] == "ok"
    assert fields[(1, "group_taxa.0.group_taxa/count")] == "7"
    assert fields[(1, "group_taxa.1.group_taxa/count")] is None
    assert not any(f.startswith("tags") for _, f in fields)
    assert {f for s, f in fields if s == 2} == {"submission_id", "group_cruise/vessel"}


def test_page_health_and_gaps(parsed):
    health = {r.asset_id: r for r in S.survey_page_health(P.page_status(parsed)).collect()}
    a = health["A"]
    assert (a.pages, a.json_pages, a.failed, a.malformed, a.records, a.reported_total, a.retried_offsets) == (
        4, 2, 1, 1, 2, 2, 2
    )
    assert health["X"].xml_pages == 1 and health["X"].reported_total is None
    assert S.survey_offset_gaps(P.page_status(parsed)).count() == 0


def test_offset_gaps(spark):
    pages = [
        page(1, "A", 0, T0, json_body([{"_id": i} for i in range(2)], count=9)),
        page(2, "A", 4, T0, json_body([{"_id": i} for i in range(4, 6)], count=9)),
        page(3, "A", 5, T0, json_body([{"_id": 5}], count=9)),
    ]
    status = P.page_status(P.parse_pages(spark.createDataFrame(pages, PAGES)))
    gaps = sorted((r.gap_start, r.gap_end, r.gap_size) for r in S.survey_offset_gaps(status).collect())
    assert gaps == [(2, 3, 2), (6, 8, 3)]


def test_upsert_keeps_the_latest_fetch(spark):
    old = {"_id": 7, "group_cruise/station": "ST01", "_last_edited": "2020-01-01T00:00:00"}
    new = {"_id": 7, "group_cruise/station": "ST02", "_last_edited": "2021-01-01T00:00:00"}
    pages = [
        page(10, "A", 0, T0 + dt.timedelta(days=5), json_body([old])),
        page(11, "A", 0, T0, json_body([new])),
        page(12, "A", 0, T0 + dt.timedelta(days=5), json_body([{"_id": 8}, new])),
    ]
    records = P.page_record_rows(P.parse_pages(spark.createDataFrame(pages, PAGES)))
    up = {r.submission_id: (r.page_id, r.station) for r in S.survey_upsert(records).collect()}
    assert up == {7: (12, "ST02"), 8: (12, None)}
    history = {r.submission_id: r for r in S.survey_edit_history(records).collect()}
    assert (history[7].copies, history[7].versions, history[7].edited) == (3, 2, True)
    repeated = S.check_unique_ids(records).collect()
    assert [(r.submission_id, r.copies, r.pages, r.versions) for r in repeated] == [(7, 3, 3, 2)]
    with pytest.raises(ValueError):
        S.check_unique_ids(records, "fail")


def test_position_check_and_station_counts(spark):
    recs = [
        {"_id": 1, "position": [40.0, 14.0], "group_cruise/station": " st 01",
         "group_cruise/sampling_date": "2001-02-03", "group_taxa": [
             {"group_taxa/valid_name_cope": "5", "group_taxa/count": "1,5"},
             {"group_taxa/valid_name_cope": "5", "group_taxa/count": "n.d."}]},
        {"_id": 2, "position": []},
        {"_id": 3, "position": [1.0, 2.0, 3.0]},
        {"_id": 4, "position": [95.0, 14.0]},
        {"_id": 5, "position": [10.0, 14.0]},
    ]
    records = P.page_record_rows(P.parse_pages(spark.createDataFrame([page(1, "A", 0, T0, json_body(recs, 5))], PAGES)))
    current = S.current_records(records)
    status = {r.submission_id: r.status for r in S.survey_position_check(current).collect()}
    assert status == {1: "ok", 2: "missing", 3: "wrong_length", 4: "invalid", 5: "outside_area"}
    counts = S.survey_station_counts(S.survey_tidy(current)).collect()
    assert [(r.station_key, str(r.sampling_date), r.aphiaid, r.n_entries, r.n_unparsed, r.total_count)
            for r in counts] == [("ST01", "2001-02-03", "5", 2, 1, 1.5)]
