"""Problems in sample-id sheets, and what a whole bundle check reports (rows made up for the test)."""

from biotables.operators import samples as S
from biotables.operators import taxonomy as T
from biotables.plans import observation_store, quality
from biotables.plans.analysis import station_year_richness
from tests.builders import (
    CELLS, LANDED, REGISTER, SAMPLE_IDS, STATIONS, VOCABULARY, WORKBOOKS, date_matrix_cells, sample_matrix_cells, station,
)
from tests.test_survey_taxa import REGISTER_ROWS

MANIFEST = [
    ("W", "counts_by_date", "S1", "W_ids", LANDED), ("W", "counts_by_date", "S1", "W_ids", LANDED),
    ("V", "counts_by_sample", "S2", "V_ids", LANDED),
]
IDS = [
    ("W_ids", 1, "30682", "MC 1", "WP2", None), ("W_ids", 2, "30682", "mc-1", None, None), ("W_ids", 3, "n/a", "MC 3", None, None),
    ("W_ids", 4, "30690", "MC 4", None, None), ("W_ids", 5, "30691", None, None, None), ("W_ids", 6, "30692", None, None, None),
    ("V_ids", 1, "2019-01-08", "A 1", None, None), ("V_ids", 2, "2019-01-09", "A 2", None, None),
]
CELL_ROWS = [
    *date_matrix_cells("W", ["30682", "30691", "Total"], [("Aaa bbb", "adult", "1", "0", "9"), ("Zzz", "egg", None, "2", None), (None, None, "3", None, None)]),
    *sample_matrix_cells("V", ["A-1", "B"], [("Old bbb", "adult", "4", "5")]),
]


def land(spark, folder):
    tables = {
        "sheet_cells": (CELL_ROWS, CELLS), "workbooks": (MANIFEST, WORKBOOKS), "sample_ids": (IDS, SAMPLE_IDS),
        "stations": ([station("S1", 40.0, None)], STATIONS), "taxon_register": (REGISTER_ROWS, REGISTER),
        "term_vocabulary": ([("stage", "adult", "Adult", "u"), ("stage", "adult", "Grown", "v"), ("unit", "individuals per cubic meter", "n", None)], VOCABULARY),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def test_conflicts(spark):
    found = S.sample_id_conflicts(spark.createDataFrame(IDS, SAMPLE_IDS), spark.createDataFrame(MANIFEST, WORKBOOKS), spark.createDataFrame(CELL_ROWS, CELLS))
    assert {tuple(r) for r in found.collect()} == {
        ("W_ids", "date_unparsed", "n/a", 1), ("W_ids", "date_repeated", "1984-01-01", 2),
        ("W_ids", "id_repeated", "mc_1", 2), ("W_ids", "id_repeated", "na", 2),
        ("W_ids", "id_without_column", "mc_3", 1), ("W_ids", "id_without_column", "mc_4", 1), ("W_ids", "id_without_column", "na_2", 1),
        ("W_ids", "column_without_id", "Total", 1), ("V_ids", "id_without_column", "a_2", 1), ("V_ids", "column_without_id", "B", 1),
    }


def test_components(spark):
    rows = [*IDS, ("W_ids", 7, "30690", "MC 9", None, None), ("W_ids", 8, "30699", "mc 9", None, None)]
    got = {(r.ids_workbook, r.id_row): tuple(r)[2:] for r in S.sample_id_components(spark.createDataFrame(rows, SAMPLE_IDS)).collect()}
    assert got["W_ids", 1] == got["W_ids", 2] == (1, 2, 1, 1)
    assert got["W_ids", 4] == got["W_ids", 7] == got["W_ids", 8] == (4, 3, 2, 2)
    assert got["W_ids", 3] == (3, 1, 0, 1) and got["W_ids", 5] == (5, 1, 1, 1) and got["V_ids", 1] == (1, 1, 1, 1)


def test_unmatched_names(spark):
    cells = [(w, r, 6, "TAXA", name) for w, r, name in [("W", 1, "Aaa bbb"), ("W", 2, "Aaa bbx"), ("W", 2, "Aaa bbx"), ("V", 1, "Aaa bbx"), ("V", 2, None), ("V", 3, "Qqq")]]
    got = {tuple(r) for r in T.unmatched_names_report(spark.createDataFrame(cells, CELLS), spark.createDataFrame(REGISTER_ROWS, REGISTER)).collect()}
    assert got == {("Aaa bbx", "Aaa bbx", "Aaa bbb", 1, 2, 2), (None, None, None, None, 1, 1), ("Qqq", "Qqq", None, None, 1, 1)}


def test_bundle_validation(spark, tmp_path):
    # Nine cells with two ids for the first date: 12 observations of 4 events, of which 7
    # have a density, 8 a stage and 3 a net.  Only the adult stage has a term with an URI.
    row = quality.validate_bundle(spark, land(spark, str(tmp_path))).collect()
    assert [tuple(r) for r in row] == [("W", 2, 1, 7 + 8 + 3, 4, True, True, 4, 1)]


def test_analyses_read_the_stored_table(spark, tmp_path):
    base = land(spark, str(tmp_path))
    rows = observation_store.harmonized_observations(spark, base).collect()
    assert {(r.workbook, r.station_code, r.decimal_latitude, r.event_id, r.taxa, r.accepted_name, r.life_stage, r.density) for r in rows} >= {
        ("W", "S1", 40.0, "mc_1", "Aaa bbb", "Aaa bbb", "Adult", 1.0), ("W", "S1", 40.0, "mc_1_2", "Aaa bbb", "Aaa bbb", "Adult", 1.0),
        ("W", "S1", 40.0, "na", "Zzz", None, "egg", 2.0), ("V", "S2", None, "a_1", "Old bbb", "Aaa bbb", "Adult", 4.0),
        ("V", "S2", None, "b", "Old bbb", "Aaa bbb", "Adult", 5.0),
    }
    kept = observation_store.store_path(spark, base)
    assert all(kept.split("/")[-1] in file for file in station_year_richness(spark, base).inputFiles())
    spark.createDataFrame(IDS[1:], SAMPLE_IDS).write.mode("overwrite").parquet(f"{base}/sample_ids.parquet")
    assert observation_store.store_path(spark, base) != kept  # changed sources give a new table
    saved = observation_store.harmonized_observations(spark, base, f"{tmp_path}/saved")
    assert saved.count() == len(rows) - 2


def test_component_labels_are_never_broadcast(spark):
    # Written labels are small files that hold many long node names.
    ids = spark.createDataFrame([("a", 1, "30707", "MC 1", None, None), ("a", 2, "30707", "MC 2", None, None)], SAMPLE_IDS)
    found = S.sample_id_components(ids)
    assert {r.component for r in found.collect()} == {1}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_columns_without_ids_are_found_from_their_headers(spark):
    cells = spark.createDataFrame([("W", r, 11 + i, h, "1") for r in (1, 2) for i, h in enumerate(("30707", "30721", "Total"))], CELLS)
    workbooks = spark.createDataFrame([("W", "counts_by_date", "ST01", "ids", LANDED)], WORKBOOKS)
    ids = spark.createDataFrame([("ids", 1, "30707", "MC 1", None, None)], SAMPLE_IDS)
    found = S.sample_id_conflicts(ids, workbooks, cells)
    assert "MapInArrow" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == [("ids", "column_without_id", "30721", 1), ("ids", "column_without_id", "Total", 1)]
