"""Analyses on observations made up for the test."""

import datetime as dt
import math
import re

import pytest

from biotables.operators import analysis as A

OBSERVED = (
    "workbook string, eventID string, eventDate date, scientificName string, individualCount double, lifeStage string, "
    "station_code string, accepted string, family string, year int"
)


def observed(spark, rows):
    """Rows of (date, taxon, density); each date is one event."""
    return spark.createDataFrame(
        [("W", str(d), d, taxon, x, None, "S", taxon, None, d.year) for d, taxon, x in rows], OBSERVED
    )


def test_trend_leaves_out_years_without_a_defined_mean(spark):
    # log10(1 + mean) is 1, 2, undefined (the mean is below -1) and 4.
    rows = [(dt.date(2000 + i, 5, 1), "A", x) for i, x in enumerate([9.0, 99.0, -5.0, 9999.0])]
    (row,) = A.abundance_trend(observed(spark, rows)).collect()
    assert (row.n_years, row.mean_log) == (4, pytest.approx(7 / 3)) and row.slope == pytest.approx(1.0)
    (forecast,) = A.abundance_forecast(observed(spark, rows)).collect()
    assert (forecast.method, forecast.forecast_year) == ("trend", 2004)
    assert forecast.forecast_density == pytest.approx(10**5 - 1)


def test_seasonal_timing(spark):
    rows = [
        (dt.date(2001, 3, 1), "A", 2.0), (dt.date(2001, 3, 9), "B", 1.0), (dt.date(2001, 6, 1), "A", 1.0), (dt.date(2001, 9, 1), "B", -4.0),
        (dt.date(2002, 3, 1), "A", 0.1), (dt.date(2003, 1, 1), "A", 0.0),
    ]
    got = {(r.accepted_name, r.year): tuple(r)[3:] for r in A.seasonal_timing(observed(spark, rows)).collect()}
    # March 2001 has two events, so A has a monthly density of 1 there and in June.
    assert got == {("A", 2001): (3, 3, 4.5, 3.75), ("B", 2001): (3, 3, 3.0, 3.0), ("A", 2002): (1, 3, 3.0, 3.75)}


def test_totals_are_summed_before_they_are_shuffled(spark):
    obs = observed(spark, [(dt.date(2001, 1, 5), "A", 1.0), (dt.date(2001, 1, 20), "A", 2.0), (dt.date(2002, 3, 5), "B", 4.0)])
    for analysis in (A.monthly_climatology, A.annual_log_means, A.abundance_forecast):
        plan = analysis(obs)._jdf.queryExecution().executedPlan().toString()
        shuffles = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
        assert shuffles and not [keys for keys in shuffles if "eventDate" in keys and "accepted" in keys]


def test_diversity_of_an_event(spark):
    obs = observed(spark, [(dt.date(2001, 1, 5), "A", 1.0), (dt.date(2001, 1, 5), "B", 3.0), (dt.date(2001, 1, 20), "A", 0.0)])
    got = {str(r.eventDate): r for r in A.event_diversity(obs).collect()}
    full, empty = got["2001-01-05"], got["2001-01-20"]
    assert (full.total_density, full.richness, full.dominance) == (4.0, 2, 0.75)
    assert math.isclose(full.shannon, -0.25 * math.log(0.25) - 0.75 * math.log(0.75))
    assert (empty.total_density, empty.richness, empty.shannon, empty.dominance) == (0.0, 0, None, None)
    # The densities of an event's taxa are shuffled once, not again for a join with their total.
    plan = A.event_diversity(obs)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"(?:SortMerge|BroadcastHash|ShuffledHash)Join", plan)) == 1


def test_events_are_counted_without_a_row_for_each(spark):
    # The first date has two ids, the id "b" two dates, and two dates have no id.
    events = [("a", 1, 5), ("b", 1, 5), ("b", 3, 9), ("c", 12, 31), (None, 4, 1), (None, 4, 2), ("d", 7, 1)]
    rows = [("W", i, dt.date(2004, m, d), t, 1.0, None, "S", t, "F", 2004) for i, m, d in events for t in "AA"]
    rows.append(("W", "e", dt.date(2005, 1, 5), "A", 2.0, None, "S", "A", "F", 2005))
    obs = spark.createDataFrame(rows, OBSERVED)
    assert sorted((r.year, r.n_present, r.n_events) for r in A.taxon_occupancy(obs).collect()) == [(2004, 7, 7), (2005, 1, 1)]
    (seen,) = A.first_last_seen(obs).collect()
    assert tuple(seen) == ("S", "A", dt.date(2004, 1, 5), dt.date(2005, 1, 5), 8)
    assert sorted(map(tuple, A.family_abundance_rollup(obs).collect())) == [("S", 2004, "F", 14.0, 5), ("S", 2005, "F", 2.0, 1)]
    for analysis in (A.taxon_occupancy, A.first_last_seen, A.family_abundance_rollup):
        assert "bit_or" in analysis(obs)._jdf.queryExecution().executedPlan().toString()
