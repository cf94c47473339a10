import datetime as dt
import re
from pathlib import Path

from pyspark.sql import functions as F

from biotables.operators import cells as C
from biotables.operators import darwin_core as D
from biotables.operators import observations as O
from biotables.operators.manifest import BY_DATE
from biotables.operators.samples import clean_sample_ids
from biotables.plans.observation_store import stored_observations
from biotables.session import checkpoint_dir
from tests.builders import (
    CELLS, LANDED, REGISTER, SAMPLE_IDS, STATIONS, VOCABULARY, WORKBOOKS, date_matrix_cells, station,
)

WB = "W1.xlsx"
ROWS = [
    ("Chiridius poppei Giesbrecht, 1893", "adult", "15.2", "0", None),
    ("Clupeidae n.i.", None, "5", "100000", "1"),
    ("Chiridius poppei Giesbrecht, 1893", "adult", "15.2", "0", None),
]


def tables(spark, extra_ids=(), net=None):
    cells = date_matrix_cells(WB, ["30707", "30721", "30735"], ROWS)
    cells.append(cells[12])  # a cell landed twice
    ids = [
        ("W1_ids.xlsx", 1, "30707", "MC 2", net, None),
        ("W1_ids.xlsx", 2, "30721", "MC 10", net, None),
        ("W1_ids.xlsx", 3, "30749", "MC 11", net, None),
        *extra_ids,
    ]
    workbooks = [
        (WB, "counts_by_date", "ST01", "W1_ids.xlsx", LANDED),
        (WB, "counts_by_date", "ST01", "W1_ids.xlsx", LANDED),
        ("W1_ids.xlsx", "sample_ids", "ST01", None, LANDED),
    ]
    return (
        spark.createDataFrame(cells, CELLS),
        spark.createDataFrame(workbooks, WORKBOOKS),
        spark.createDataFrame(ids, SAMPLE_IDS),
        spark.createDataFrame([station("ST01", 40.81, 14.25)], STATIONS),
    )


def bundle(spark, **kw):
    cells, workbooks, ids, stations = tables(spark, **kw)
    pos = O.observations_with_position(cells, workbooks, ids)
    numbered = D.numbered_occurrences(pos)
    obs = pos.select(*O.OBSERVATION_COLUMNS)
    events = D.event_table(obs, workbooks, stations)
    occ = D.occurrence_table(numbered)
    emof = D.emof_table(numbered)
    return obs, events, occ, emof, workbooks


def test_occurrences_match_the_worked_example(spark):
    _, _, occ, _, _ = bundle(spark)
    got = sorted(
        (r.occurrenceID, r.eventID, r.scientificName, r.individualCount, r.lifeStage, r.occurrenceStatus)
        for r in occ.collect()
    )
    chir, clup = "Chiridius poppei Giesbrecht, 1893", "Clupeidae n.i."
    assert got == sorted([
        ("mc_10-occ1", "mc_10", chir, 0.0, "adult", "absent"),
        ("mc_10-occ2", "mc_10", clup, 100000.0, None, "present"),
        ("mc_2-occ3", "mc_2", chir, 15.2, "adult", "present"),
        ("mc_2-occ4", "mc_2", clup, 5.0, None, "present"),
        ("NA-occ5", None, chir, None, "adult", None),
        ("NA-occ6", None, clup, 1.0, None, "present"),
    ])


def test_events_emof_and_summary(spark):
    obs, events, occ, emof, workbooks = bundle(spark)
    ev = sorted((r.eventID or "", r.eventDate.isoformat()) for r in events.collect())
    assert ev == [("", "1984-02-23"), ("mc_10", "1984-02-09"), ("mc_2", "1984-01-26")]
    assert {r.decimalLatitude for r in events.collect()} == {40.81}
    values = sorted((r.occurrenceID, r.measurementType, r.measurementValue) for r in emof.collect())
    assert values == sorted([
        ("mc_10-occ1", "individualCount", "0"), ("mc_10-occ1", "lifeStage", "adult"),
        ("mc_10-occ2", "individualCount", "100000"), ("mc_2-occ3", "individualCount", "15.2"),
        ("mc_2-occ3", "lifeStage", "adult"), ("mc_2-occ4", "individualCount", "5"),
        ("NA-occ5", "lifeStage", "adult"), ("NA-occ6", "individualCount", "1"),
    ])
    units = {(r.measurementType, r.measurementUnit, r.measurementRemarks) for r in emof.collect()}
    assert ("lifeStage", "categorical", "Development stage classification") in units
    summary = D.run_summary(obs, workbooks, dt.datetime(2025, 1, 1)).first()
    assert (summary.total_events, summary.total_occurrences, summary.total_measurements) == (3, 6, 8)
    assert (summary.unique_taxa, str(summary.date_min), str(summary.date_max)) == (2, "1984-01-26", "1984-02-23")


def test_second_id_on_a_date_and_extra_facts(spark):
    extra = [("W1_ids.xlsx", 4, "30707", "MC 3", "WP2", None)]
    _, events, occ, emof, _ = bundle(spark, extra_ids=extra, net="WP2")
    assert events.count() == 4
    assert occ.count() == 8
    nets = emof.filter(F.col("measurementType") == "net")
    # The two occurrences of the date without a sample id carry no net.
    assert nets.count() == 6
    assert {r.measurementUnit for r in nets.collect()} == {"text"}


def test_numbering_does_not_depend_on_partitioning(spark):
    _, _, occ, _, _ = bundle(spark)
    cells, workbooks, ids, _ = tables(spark)
    pos = O.observations_with_position(cells.repartition(7), workbooks, ids.repartition(3))
    again = D.occurrence_table(D.numbered_occurrences(pos.repartition(5)))
    assert sorted(map(tuple, occ.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)


def test_occurrence_numbers_run_one_to_n_per_workbook(spark):
    from tests.conftest import data_dir
    from biotables.plans import publication as P

    occ = P.occurrence_table(spark, data_dir("sf0.001"))
    n = F.regexp_extract("occurrenceID", r"-occ([0-9]+)$", 1).cast("long")
    per = occ.groupBy("workbook").agg(
        F.count("*").alias("c"), F.min(n).alias("lo"), F.max(n).alias("hi"), F.count_distinct(n).alias("d")
    )
    assert per.filter((F.col("lo") != 1) | (F.col("hi") != F.col("c")) | (F.col("d") != F.col("c"))).count() == 0


def test_clean_ids_suffix_repeats(spark):
    ids = spark.createDataFrame(
        [("S", 1, "1", "MC 1", None, None), ("S", 2, "2", "MC-1", None, None),
         ("S", 3, "3", "MC2", None, None), ("S", 4, "4", "318", None, None)],
        SAMPLE_IDS,
    )
    got = [r.event_id for r in clean_sample_ids(ids).orderBy("id_row").collect()]
    assert got == ["mc_1", "mc_1_2", "mc2", "x318"]


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cells_of_a_row_are_gathered_before_the_shuffle(spark):
    cells, workbooks, _, _ = tables(spark)
    melted = C.melt_date_matrix(cells, workbooks)
    assert melted.count() == 9
    assert "partial_collect_list" in physical_plan(melted)


def test_rows_of_a_long_workbook_are_dealt_to_blocks(spark):
    rows = [(f"Taxon {i % 700}", None, str(i % 700), "0") for i in range(1400)]
    cells = spark.createDataFrame(date_matrix_cells(WB, ["30707", "30721"], rows), CELLS)
    _, workbooks, ids, _ = tables(spark)
    pos = O.observations_with_position(cells, workbooks, ids)
    assert "partial_collect_list" in physical_plan(pos)
    got = sorted((r.first_row, r.first_col, r.eventID, r.individualCount) for r in pos.collect())
    assert got == [x for i in range(700) for x in ((i + 1, 11, "mc_2", float(i)), (i + 1, 12, "mc_10", 0.0))]


def test_cells_are_packed_before_anything_sorts_or_groups_them(spark):
    cells, workbooks, ids, _ = tables(spark)
    for rows in (C.melt_date_matrix(cells, workbooks), O.observations_with_position(cells, workbooks, ids)):
        below = physical_plan(rows).split("MapInArrow")[1].split("Scan ")[0]
        assert "Aggregate" not in below and "Sort" not in below


def test_observations_do_not_depend_on_where_cells_landed(spark):
    cells, workbooks, ids, _ = tables(spark)
    pos = [O.observations_with_position(c, workbooks, ids) for c in (cells.coalesce(1), cells.unionAll(cells).repartition(9))]
    first, again = [sorted(map(tuple, p.collect()), key=str) for p in pos]
    assert first == again and len(first) == 6


def test_repeated_rows_are_compared_without_moving_single_cells(spark):
    rows = [("Oithona", "adult", "1", None), ("Oithona", "adult", "1", "2"), ("Acartia", None, "3", "4"), ("Acartia", None, "3", "4"), ("Eggs", None, "5", "6")]
    cells = spark.createDataFrame(date_matrix_cells(WB, ["30707", "30721"], rows), CELLS)
    _, workbooks, _, _ = tables(spark)
    found = C.duplicate_matrix_rows(cells.unionAll(cells), workbooks)
    assert "MapInArrow" in physical_plan(found) and "collect_list" not in physical_plan(found)
    got = sorted((r.taxa, r.stage, r.first_row, r.n_rows, r.conflicting) for r in found.collect())
    assert got == [("Acartia", None, 3, 2, False), ("Oithona", "adult", 1, 2, True)]


def test_observations_without_addresses_shuffle_none(spark):
    cells, workbooks, ids, _ = tables(spark)
    plan = O.tidy_observations(cells, workbooks, ids)._jdf.queryExecution().optimizedPlan().toString()
    assert "first_row" not in plan and "first_col" not in plan
    want = O.observations_with_position(cells, workbooks, ids).select(*O.OBSERVATION_COLUMNS)
    assert sorted(map(str, O.tidy_observations(cells, workbooks, ids).collect())) == sorted(map(str, want.collect()))


def test_stored_observations_are_written_once(spark, tmp_path):
    names = ("sheet_cells", "workbooks", "sample_ids", "stations", "taxon_register", "term_vocabulary")
    empty = [spark.createDataFrame([], schema) for schema in (REGISTER, VOCABULARY)]
    for name, table in zip(names, [*tables(spark), *empty]):
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    shared = Path(checkpoint_dir(spark).removeprefix("file:"))
    before = set(shared.glob("stored-*"))
    assert stored_observations(spark, str(tmp_path), BY_DATE).count() == 6
    written = [spark.read.parquet(str(path)).columns for path in set(shared.glob("stored-*")) - before]
    assert written and not [columns for columns in written if "individualCount" in columns]


def test_values_are_shuffled_once_to_where_their_labels_meet(spark):
    # Rows 1, 301 and 602 are alike, as are 2 and 603, of which one has no label cells at all.
    rows = [("Oithona", None, "1", "2"), (None, None, "3", None), *[(f"Taxon {i}", None, "9", "9") for i in range(298)], ("Oithona", None, "1", "4")]
    rows += [*[(f"Taxon {i}", "adult", "9", "9") for i in range(300)], ("Oithona", None, "5", "2"), (None, None, "3", "6")]
    cells = [c for c in date_matrix_cells(WB, ["30707", "30721"], rows) if c[1] != 603 or c[2] > 10]
    _, workbooks, ids, _ = tables(spark)
    obs = O.tidy_observations(spark.createDataFrame(cells, CELLS).repartition(5), workbooks, ids)
    assert not re.findall(r"hashpartitioning\([^)]*sheet_row", physical_plan(obs))
    got = sorted((str(r.scientificName), r.eventID, str(r.individualCount)) for r in obs.collect() if not str(r.scientificName).startswith("Taxon"))
    oithona = [("Oithona", "mc_10", x) for x in ("2.0", "4.0")] + [("Oithona", "mc_2", x) for x in ("1.0", "5.0")]
    assert got == sorted([("None", "mc_2", "3.0"), ("None", "mc_10", "None"), ("None", "mc_10", "6.0"), *oithona])
