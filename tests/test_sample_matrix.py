import datetime as dt

from biotables.operators import sample_matrix as M
from tests.builders import CELLS, LANDED, SAMPLE_IDS, WORKBOOKS, sample_matrix_cells


def test_sample_keyed_observations_and_sums(spark):
    cells = spark.createDataFrame(
        sample_matrix_cells(
            "S1.xlsx", ["MC 1", "MC 2"],
            [("Amphipoda", "adult", "1.5", None), ("Amphipoda", "juvenile", "2.5", "3")],
        ),
        CELLS,
    )
    workbooks = spark.createDataFrame(
        [("S1.xlsx", "counts_by_sample", "ST01", "S1_ids.xlsx", LANDED)], WORKBOOKS
    )
    ids = spark.createDataFrame(
        [("S1_ids.xlsx", 1, "2019-01-08", "MC 1", None, None),
         ("S1_ids.xlsx", 2, "2019-01-22 00:00:00", "MC 3", None, None)],
        SAMPLE_IDS,
    )
    obs = M.sample_matrix_observations(cells, workbooks, ids)
    rows = sorted((r.sample_id, str(r.date), r.taxa, r.stage, r.ind_m3) for r in obs.collect())
    assert rows == sorted([
        ("mc_1", "2019-01-08", "Amphipoda", "adult", 1.5),
        ("mc_1", "2019-01-08", "Amphipoda", "juvenile", 2.5),
        ("mc_2", "None", "Amphipoda", "adult", None),
        ("mc_2", "None", "Amphipoda", "juvenile", 3.0),
        ("mc_3", "2019-01-22", None, None, None),
    ])
    sums = sorted((str(r.date), r.taxa, r.ind_m3) for r in M.sum_abundance(obs, workbooks).collect())
    assert sums == [("2019-01-08", "Amphipoda", 4.0), ("None", "Amphipoda", 3.0)]
    series = M.taxon_series(M.sum_abundance(obs, workbooks), ["Amphipoda"]).orderBy("series_pos").collect()
    assert [(str(r.date), r.series_pos) for r in series] == [("2019-01-08", 1), ("None", 2)]
    assert dt.date(2019, 1, 8) == series[0].date


def test_slice_of_first_seen_names(spark):
    cells = spark.createDataFrame(
        [("B.xlsx", 1, 1, "TAXA", "z"), ("A.xlsx", 2, 6, "TAXA", "y"), ("A.xlsx", 1, 6, "TAXA", "x"),
         ("A.xlsx", 3, 6, "TAXA", None), ("B.xlsx", 2, 1, "TAXA", "x")],
        CELLS,
    )
    got = [(r.position, r.taxa) for r in M.slice_distinct_names(cells, 2, 10).orderBy("position").collect()]
    assert got == [(2, "y"), (3, None), (4, "z")]
