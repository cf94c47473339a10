"""Surveys under accepted names: publication, environment and comparison with workbooks."""

import datetime as dt
from biotables.operators import surveys as S
from biotables.operators import taxonomy as T
from biotables.plans import surveys as jobs
from biotables.session import ship_package
from biotables.sources import survey_pages as P
from tests.builders import PAGES, REGISTER
from tests.test_surveys import T0, json_body, page

# Taxon 2 is a synonym of 1; 3 is doubtful; 4 points to a row that is not there.
REGISTER_ROWS = [
    (1, "Aaa bbb", None, "u1", "Species", "accepted", 1, "Aaa bbb", "K", "P", "C", None, "F", "Aaa", "bbb"),
    (2, "Old bbb", None, "u2", "Species", "unaccepted", 1, "Aaa bbb", "K", None, None, None, None, None, None),
    (3, "Doubt x", None, "u3", "Species", "nomen dubium", None, None, "K", "P", "C", "O", "F", None, None),
    (4, "Lost y", None, "u4", "Species", "unaccepted", 99, "Gone", "K", "P", "C", "O", "F", None, None),
    (5, "Ccc ddd", None, "u5", "Species", "accepted", 5, "Ccc ddd", "K", "P", "C", "O", "F", "Ccc", "ddd"),
]


def entry(taxon, count, stage=None):
    return {"group_taxa/valid_name_cope": taxon, "group_taxa/count": count, "group_taxa/stage": stage}


# Made-up submissions: (id, station, date, temperature, position, entries).
SUBMISSIONS = [
    (7, "st 01", "2020-03-04T10:00", "14,5", [40.0, 14.0], [entry("1", "3"), entry("2", "4", "adult"), entry("other", "x"), {"group_taxa/count": None}, entry("5\n", "0")]),
    (8, "ST01", "2020-03-05", "15.5", [40.0], [entry("2", "1.5"), entry("5", "-1")]),
    (9, None, "soon", "warm", None, []),
]


def landed(spark):
    ship_package(spark)
    records = [
        {"_id": i, "group_cruise/station": s, "group_cruise/sampling_date": d, "group_environment/temperature": t, "position": p, "group_taxa": e}
        for i, s, d, t, p, e in SUBMISSIONS
    ]
    return spark.createDataFrame([page(1, "F", 0, T0, json_body(records))], PAGES)


def current(spark):
    return S.current_records(P.page_record_rows(P.parse_pages(landed(spark))))


def register(spark):
    return spark.createDataFrame(REGISTER_ROWS, REGISTER)


def test_hierarchy_gaps(spark):
    got = {r.taxon_id: (r.accepted_status, r.missing_ranks, r.family_missing) for r in T.register_hierarchy_gaps(register(spark)).collect()}
    every = ["phylum", "class_name", "order_name", "family"]
    assert got == {1: ("accepted", ["order_name"], False), 2: ("accepted", ["order_name"], False), 3: (None, every, True), 4: (None, every, True)}


def test_ingest_of_landed_pages(spark, out_dir, tmp_path):
    pages = [
        page(1, "F", 0, T0, json_body([{"_id": 1}, {"_id": 2}])),
        page(2, "F", 1, T0 + dt.timedelta(hours=1), json_body([{"_id": 2, "group_cruise/station": "new"}, {"_id": 3}])),
        page(3, "F", 9, T0, "<html/>", status=502, ctype="text/html"),
        page(4, "F", 9, T0, "<html/>", ctype="text/html"),
        page(5, "F", 9, T0, "{"),
        page(6, "G", 0, T0, "<r><count>--5</count><results><item><_id>1</_id></item></results></r>", ctype="application/xml"),
    ]
    spark.createDataFrame(pages, PAGES).write.parquet(f"{tmp_path}/survey_pages.parquet")
    ship_package(spark)
    for _ in range(2):
        got = {tuple(r) for r in jobs.survey_ingest(spark, str(tmp_path), out_dir).collect()}
        assert got == {("F", 5, 3, 4, 3, 1), ("G", 1, 0, 1, 1, 0)}
        bad = spark.read.parquet(f"{out_dir}/quarantine").select("page_id", "reason").collect()
        assert sorted(map(tuple, bad)) == [(3, "http_status"), (4, "content_type"), (5, "malformed")]
        tidy = spark.read.parquet(f"{out_dir}/tidy").select("asset_id", "submission_id", "station").collect()
        assert sorted(map(tuple, tidy)) == [("F", 1, None), ("F", 2, "new"), ("F", 3, None), ("G", 1, None)]
        assert spark.read.parquet(f"{out_dir}/repeated_ids").count() == 1
