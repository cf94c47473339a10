"""Workbooks, surveys and events held against each other (rows made up for the test)."""

import datetime as dt
from biotables.plans.quality import curation_worklist
from tests.test_samples import land

DAY = dt.date(2020, 5, 10)
TIDY = (
    "asset_id string, submission_id bigint, station string, sampling_date string, temperature string, salinity string, "
    "volume string, dilution string, n_sample int, count string, stage string, aphiaid string"
)


def test_worklist(spark, tmp_path):
    base = land(spark, str(tmp_path))
    for _ in range(2):
        got = {(r.workbook, r.issue, r.detail): r.n for r in curation_worklist(spark, base, f"{tmp_path}/list").collect()}
    assert got["W", "header_not_a_date", "Total"] == 1 and got["W", "date_unparsed", "n/a"] == 1
    assert got["W", "unmatched_name", "Zzz"] == 1 and got["W", "unmatched_name", None] == 1
    assert got["W", "unmapped_lifeStage", "egg"] == 4 and got["W", "unmapped_net", "WP2"] == 3
    assert ("W", "unmapped_lifeStage", "adult") not in got and got["V", "column_without_id", "B"] == 1
    assert not any(issue == "ids_missing" for _, issue, _ in got)
