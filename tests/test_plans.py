"""Plan shape and approximate results: no Python in the hot path, no
cartesian products, and estimates within their stated error."""

import math

import pandas as pd
from pyspark.sql import functions as F

from biotables.operators import analysis as A
from biotables.plans import analysis, publication, taxonomy
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_stay_in_the_jvm(spark):
    base = data_dir("sf0.001")
    for df in (publication.occurrence_table(spark, base), publication.emof_table(spark, base),
               taxonomy.match_taxa(spark, base)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_filters_and_columns_reach_the_scan(spark):
    df = taxonomy.standardize_names(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(header), EqualTo(header,TAXA)]" in text
    assert "ReadSchema: struct<header:string,cell:string>" in text


def test_approximations_within_their_bounds(spark):
    obs = analysis.resolved_observations(spark, data_dir("sf0.01"))
    exact = {(r.station_code, r.year): r.n_taxa for r in A.station_year_richness(obs).collect()}
    for r in A.approx_station_richness(obs).collect():
        n = exact[(r.station_code, r.year)]
        assert (r.approx_taxa == 0) if n == 0 else abs(r.approx_taxa - n) <= 0.05 * n
    values = A.present(obs).groupBy("station_code", "accepted").agg(
        F.sort_array(F.collect_list("individualCount")).alias("v")
    )
    truth = {(r.station_code, r.accepted): r.v for r in values.collect()}
    for r in A.abundance_quantiles(obs).collect():
        v = truth[(r.station_code, r.accepted_name)]
        assert r.n == len(v)
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            assert est in v
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            target = math.ceil(q * len(v))
            assert min(abs(rank - target) for rank in ranks) <= 0.01 * len(v) + 1


def test_frequent_names_are_exact(spark):
    base = data_dir("sf0.01")
    got = {r.name: r.est_rows for r in analysis.frequent_raw_names(spark, base).collect()}
    rows = analysis.matrix_row_names(*[spark.read.parquet(f"{base}/{t}.parquet") for t in ("sheet_cells", "workbooks")])
    counts = rows.groupBy("name").count().collect()
    total = sum(r["count"] for r in counts)
    want = {r.name: r["count"] for r in counts if r["count"] >= 0.01 * total}
    assert got == want


def test_forecast_matches_a_direct_fit(spark):
    obs = analysis.resolved_observations(spark, data_dir("sf0.001"))
    fc = A.abundance_forecast(obs).toPandas()
    pdf = obs.toPandas()
    pdf = pdf[pdf["accepted"].notna()]
    row = fc[fc["method"] == "trend"].iloc[0]
    st, taxon, month = row.station_code, row.accepted_name, row.month
    events = obs.filter(F.col("station_code") == st).select("workbook", "eventID", "eventDate").distinct().toPandas()
    events["year"] = pd.to_datetime(events["eventDate"]).dt.year
    events = events[pd.to_datetime(events["eventDate"]).dt.month == month]
    dens = pdf[(pdf.station_code == st) & (pdf.accepted == taxon)]
    dens = dens[pd.to_datetime(dens["eventDate"]).dt.month == month]
    per_year = events.groupby("year").size().to_frame("n").join(
        dens.assign(year=pd.to_datetime(dens["eventDate"]).dt.year).groupby("year")["individualCount"].sum()
    ).fillna(0.0)
    y = (1 + per_year["individualCount"] / per_year["n"]).map(math.log10)
    x = per_year.index.to_series().astype(float)
    slope = ((x - x.mean()) * (y - y.mean())).sum() / ((x - x.mean()) ** 2).sum()
    level = y.mean() + slope * (row.forecast_year - x.mean())
    assert math.isclose(row.forecast_density, max(10 ** level - 1, 0.0), rel_tol=1e-9, abs_tol=1e-12)
