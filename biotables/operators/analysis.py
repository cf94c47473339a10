"""Abundance analyses over resolved observations.

Observations here are tidy observations with a known density and date, each
carrying its workbook's station and the accepted name its taxon text resolves
to in the register (null when unresolved).  An event is a distinct
(workbook, eventID, eventDate), a null eventID being a value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biotables.operators.joins import join_null_safe, small_side
from biotables.session import stored_once

EVENT = ["workbook", "eventID", "eventDate"]
# Days that one whole number can mark, and such numbers for a year.
DAYS_PER_WORD = 64
WORDS_PER_YEAR = 6


def present(obs: DataFrame) -> DataFrame:
    """Observations of a resolved taxon with a density above zero."""
    return obs.filter(F.col("accepted").isNotNull() & (F.col("individualCount") > 0))


def count_events(obs: DataFrame, *keys: str, dated: bool = True, **sums: Column) -> DataFrame:
    """(keys, n_events, sums) in parts that add up: one for each workbook and year of ``keys``.

    The days of a year with events are marked as bits, so tasks hand on a row for each
    workbook and year, not for each event.  Where a date has several ids or an id has
    several dates in its year, the id stands beside the bits.  Unless ``dated``, an id
    is one event in a year, whatever its dates.
    """
    day = ["workbook", "eventDate"]
    events = obs.select(*EVENT, F.year("eventDate").alias("of_year")).distinct()
    dates_of_id = F.count("*").over(Window.partitionBy("workbook", "of_year", "eventID"))
    by_id = (
        events.withColumn("n_dates", dates_of_id).groupBy(*day)
        .agg(F.count("*").alias("n_ids"), F.max("n_dates").alias("n_dates"))
        .filter("n_ids > 1 OR n_dates > 1").select(*day, F.lit(True).alias("by_id"))
    )
    place = F.dayofyear("eventDate") - 1
    place = place if dated else F.when(F.col("by_id"), 0).otherwise(place)
    marked = obs.join(small_side(stored_once(by_id)), day, "left").withColumn("place", place)
    bit = F.expr(f"shiftleft(1L, place % {DAYS_PER_WORD})")
    words = [f"word{i}" for i in range(WORDS_PER_YEAR)]
    marks = [F.bit_or(F.when(F.floor(F.col("place") / DAYS_PER_WORD) == i, bit).otherwise(F.lit(0).cast("bigint"))).alias(w) for i, w in enumerate(words)]
    n_events = sum((F.bit_count(w) for w in words[1:]), F.bit_count(words[0])).cast("bigint")
    return (
        marked.groupBy(*keys, "workbook", F.year("eventDate").alias("of_year"), F.when(F.col("by_id"), F.struct("eventID")).alias("id"))
        .agg(*marks, *[c.alias(name) for name, c in sums.items()])
        .select(*keys, n_events.alias("n_events"), *sums)
    )


def station_year_richness(obs: DataFrame) -> DataFrame:
    events = (
        obs.select("station_code", "year", *EVENT).distinct()
        .groupBy("station_code", "year").agg(F.count("*").alias("n_events"))
    )
    taxa = (
        present(obs).select("station_code", "year", "accepted").distinct()
        .groupBy("station_code", "year").agg(F.count("*").alias("n_taxa"))
    )
    unresolved = (
        obs.filter(F.col("accepted").isNull() & (F.col("individualCount") > 0))
        .select("station_code", "year", "scientificName").distinct()
        .groupBy("station_code", "year").agg(F.count("scientificName").alias("n_unresolved"))
    )
    zero = F.lit(0).cast("bigint")
    return (
        events.join(taxa, ["station_code", "year"], "left")
        .join(unresolved, ["station_code", "year"], "left")
        .select(
            "station_code",
            F.col("year").cast("int"),
            "n_events",
            F.coalesce("n_taxa", zero).alias("n_taxa"),
            F.coalesce("n_unresolved", zero).alias("n_unresolved"),
        )
    )


def approx_station_richness(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As station_year_richness, with distinct taxa estimated by HyperLogLog++."""
    events = (
        obs.select("station_code", "year", *EVENT).distinct()
        .groupBy("station_code", "year").agg(F.count("*").alias("n_events"))
    )
    taxa = present(obs).groupBy("station_code", "year").agg(
        F.approx_count_distinct("accepted", rsd).alias("approx")
    )
    return events.join(taxa, ["station_code", "year"], "left").select(
        "station_code",
        F.col("year").cast("int"),
        "n_events",
        F.coalesce("approx", F.lit(0)).cast("double").alias("approx_taxa"),
    )


def taxon_occupancy(obs: DataFrame) -> DataFrame:
    events = (
        obs.select("station_code", "year", *EVENT).distinct()
        .groupBy("station_code", "year").agg(F.count("*").alias("n_events"))
    )
    keys = ["station_code", "year", "accepted"]
    presence = count_events(present(obs), *keys).groupBy(*keys).agg(F.sum("n_events").alias("n_present"))
    return presence.join(events, ["station_code", "year"]).select(
        "station_code",
        F.col("year").cast("int"),
        F.col("accepted").alias("accepted_name"),
        "n_present",
        "n_events",
        (F.col("n_present") / F.col("n_events")).alias("occupancy"),
    )


def event_taxon_density(obs: DataFrame) -> DataFrame:
    """Density of each resolved taxon in each event: the sum over its observations."""
    return (
        obs.filter(F.col("accepted").isNotNull())
        .groupBy("station_code", *EVENT, "accepted")
        .agg(F.sum("individualCount").alias("density"))
    )


def taxon_totals(obs: DataFrame, *period: Column) -> DataFrame:
    """Density of each resolved taxon per station and period (``total``).

    Summed straight from the observations, so that tasks hand on a row for each
    taxon and period, not for each event.
    """
    return (
        obs.filter(F.col("accepted").isNotNull())
        .groupBy("station_code", "accepted", *period)
        .agg(F.sum("individualCount").alias("total"))
    )


def _station_events(obs: DataFrame) -> DataFrame:
    return obs.select("station_code", *EVENT).distinct()


def monthly_climatology(obs: DataFrame) -> DataFrame:
    events = _station_events(obs).withColumn("month", F.month("eventDate")).withColumn(
        "year", F.year("eventDate")
    )
    months = events.groupBy("station_code", "month").agg(
        F.count("*").alias("n_events"), F.count_distinct("year").alias("n_years")
    )
    taxa = obs.filter(F.col("accepted").isNotNull()).select("station_code", "accepted").distinct()
    sums = taxon_totals(obs, F.month("eventDate").alias("month"))
    return (
        taxa.join(months, "station_code")
        .join(sums, ["station_code", "accepted", "month"], "left")
        .select(
            "station_code",
            F.col("accepted").alias("accepted_name"),
            F.col("month").cast("int"),
            "n_events",
            "n_years",
            (F.coalesce("total", F.lit(0.0)) / F.col("n_events")).alias("mean_density"),
        )
    )


def seasonal_timing(obs: DataFrame) -> DataFrame:
    """When in the year each taxon is densest at a station, against its usual timing.

    Months without events are left out, not filled.  ``central_month`` is the mean
    month weighted by monthly density (densities below zero count as zero);
    ``usual_month`` is its mean over the years in which the taxon occurred.
    """
    year, month = F.year("eventDate").alias("year"), F.month("eventDate").alias("month")
    months = _station_events(obs).groupBy("station_code", year, month).agg(F.count("*").alias("n_events"))
    sampled = months.groupBy("station_code", "year").agg(
        F.count("*").cast("int").alias("n_months"), F.min("month").alias("first_month"), F.max("month").alias("last_month")
    )
    monthly = (
        event_taxon_density(obs)
        .groupBy("station_code", "accepted", year, month)
        .agg(F.sum(F.greatest("density", F.lit(0.0))).alias("total"))
        .filter("total > 0")
        .join(months, ["station_code", "year", "month"])
        .withColumn("density", F.col("total") / F.col("n_events"))
    )
    seasons = monthly.groupBy("station_code", "accepted", "year").agg(
        F.max(F.struct("density", (-F.col("month")).alias("rank"))).alias("peak"),
        (F.sum(F.col("month") * F.col("density")) / F.sum("density")).alias("central"),
    )
    # Rounding must not carry the mean past the sampled months.
    central = F.least(F.greatest("central", "first_month"), "last_month")
    timed = seasons.join(sampled, ["station_code", "year"]).withColumn("central_month", central)
    return timed.select(
        "station_code",
        F.col("accepted").alias("accepted_name"),
        F.col("year").cast("int"),
        "n_months",
        (-F.col("peak.rank")).cast("int").alias("peak_month"),
        "central_month",
        F.avg("central_month").over(Window.partitionBy("station_code", "accepted")).alias("usual_month"),
    )


def annual_log_means(obs: DataFrame) -> DataFrame:
    """(station_code, accepted, year, annual_mean, L) for every taxon seen at a
    station and every year with events there; absent taxa count zero."""
    events = _station_events(obs).withColumn("year", F.year("eventDate"))
    years = events.groupBy("station_code", "year").agg(F.count("*").alias("n_events"))
    taxa = obs.filter(F.col("accepted").isNotNull()).select("station_code", "accepted").distinct()
    sums = taxon_totals(obs, F.year("eventDate").alias("year"))
    mean = F.coalesce("total", F.lit(0.0)) / F.col("n_events")
    return (
        taxa.join(years, "station_code")
        .join(sums, ["station_code", "accepted", "year"], "left")
        .select("station_code", "accepted", "year", mean.alias("annual_mean"))
        .withColumn("L", F.log10(F.lit(1.0) + F.col("annual_mean")))
    )


def annual_anomaly(obs: DataFrame) -> DataFrame:
    a = annual_log_means(obs)
    w = Window.partitionBy("station_code", "accepted")
    return a.select(
        "station_code",
        F.col("accepted").alias("accepted_name"),
        F.col("year").cast("int"),
        "annual_mean",
        (F.col("L") - F.avg("L").over(w)).alias("anomaly"),
    )


def abundance_trend(obs: DataFrame) -> DataFrame:
    a = annual_log_means(obs)
    n = F.count("*")
    # Years without a defined L enter neither the mean nor the slope.
    return a.groupBy("station_code", "accepted").agg(
        n.cast("int").alias("n_years"),
        F.avg("L").alias("mean_log"),
        F.when(n >= 3, F.regr_slope("L", "year")).alias("slope"),
    ).withColumnRenamed("accepted", "accepted_name")


def first_last_seen(obs: DataFrame) -> DataFrame:
    parts = count_events(
        present(obs), "station_code", "accepted", first_present=F.min("eventDate"), last_present=F.max("eventDate")
    )
    return parts.groupBy("station_code", F.col("accepted").alias("accepted_name")).agg(
        F.min("first_present").alias("first_present"),
        F.max("last_present").alias("last_present"),
        F.sum("n_events").alias("n_present_events"),
    )


def top_taxa_per_station(obs: DataFrame, k: int = 10) -> DataFrame:
    totals = (
        obs.filter(F.col("accepted").isNotNull())
        .groupBy("station_code", "accepted")
        .agg(F.sum("individualCount").alias("total_density"))
    )
    w = Window.partitionBy("station_code").orderBy(F.desc("total_density"), F.asc("accepted"))
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(
            "station_code",
            F.col("rank").cast("int"),
            F.col("accepted").alias("accepted_name"),
            "total_density",
        )
    )


def event_diversity(obs: DataFrame) -> DataFrame:
    events = obs.select(*EVENT).distinct()
    dens = event_taxon_density(obs).filter(F.col("density") > 0)
    # An event's total stands beside each of its taxa, which meet in one task once.
    p = F.col("density") / F.col("total")
    found = (
        dens.select(*EVENT, "density")
        .withColumn("total", F.sum("density").over(Window.partitionBy(*EVENT)))
        .groupBy(*EVENT)
        .agg(
            F.max("total").alias("total"),
            F.count("*").alias("richness"),
            F.max("density").alias("top"),
            F.sum(-p * F.log(p)).alias("shannon"),
        )
    )
    return join_null_safe(events, found, EVENT, "left").select(
        *EVENT,
        F.coalesce("total", F.lit(0.0)).alias("total_density"),
        F.coalesce("richness", F.lit(0)).cast("bigint").alias("richness"),
        F.col("shannon"),
        (F.col("top") / F.col("total")).alias("dominance"),
    )


def stage_structure(obs: DataFrame) -> DataFrame:
    stage = F.lower(F.regexp_replace("lifeStage", r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
    totals = obs.groupBy("station_code", F.year("eventDate").alias("year"), stage.alias("life_stage")).agg(
        F.sum("individualCount").alias("total_density")
    )
    year_total = F.sum("total_density").over(Window.partitionBy("station_code", "year"))
    return totals.select(
        "station_code",
        F.col("year").cast("int"),
        "life_stage",
        "total_density",
        F.when(year_total != 0, F.col("total_density") / year_total).alias("share"),
    )


def family_abundance_rollup(obs: DataFrame) -> DataFrame:
    parts = count_events(obs, "station_code", "year", "family", dated=False, total=F.sum("individualCount"))
    return parts.groupBy("station_code", F.col("year").cast("int").alias("year"), "family").agg(
        F.sum("total").alias("total_density"), F.sum("n_events").alias("n_events")
    )


def community_turnover(obs: DataFrame) -> DataFrame:
    dates = obs.select("station_code", F.col("eventDate").alias("date")).distinct()
    w = Window.partitionBy("station_code").orderBy("date")
    pairs = dates.withColumn("previous_date", F.lag("date").over(w)).filter(
        F.col("previous_date").isNotNull()
    )
    dens = (
        obs.filter(F.col("accepted").isNotNull())
        .groupBy("station_code", F.col("eventDate").alias("d"), "accepted")
        .agg(F.sum("individualCount").alias("x"))
    )
    cur = pairs.join(dens, (pairs.station_code == dens.station_code) & (pairs.date == dens.d)).select(
        pairs.station_code, "date", "previous_date", "accepted", F.col("x").alias("a")
    )
    prv = pairs.join(
        dens, (pairs.station_code == dens.station_code) & (pairs.previous_date == dens.d)
    ).select(pairs.station_code, "date", "previous_date", "accepted", F.col("x").alias("b"))
    keys = ["station_code", "date", "previous_date", "accepted"]
    both = cur.join(prv, keys, "full").select(
        "station_code",
        "date",
        "previous_date",
        F.coalesce("a", F.lit(0.0)).alias("a"),
        F.coalesce("b", F.lit(0.0)).alias("b"),
    )
    sums = both.groupBy("station_code", "date", "previous_date").agg(
        F.sum(F.abs(F.col("a") - F.col("b"))).alias("num"), F.sum(F.col("a") + F.col("b")).alias("den")
    )
    return pairs.join(sums, ["station_code", "date", "previous_date"], "left").select(
        "station_code",
        "date",
        "previous_date",
        F.when(F.col("den") != 0, F.col("num") / F.col("den")).alias("bray_curtis"),
    )


def sampling_gaps(observations: DataFrame, max_gap: int = 45) -> DataFrame:
    """Stretches over ``max_gap`` days without sampling, from rows (station_code, date)."""
    dates = observations.select("station_code", F.col("date").alias("d")).filter("d IS NOT NULL").distinct()
    w = Window.partitionBy("station_code").orderBy("d")
    gaps = dates.select(
        "station_code", F.lag("d").over(w).alias("gap_start"), F.col("d").alias("gap_end")
    ).filter(F.col("gap_start").isNotNull())
    gaps = gaps.withColumn("gap_days", F.datediff("gap_end", "gap_start").cast("int"))
    return gaps.filter(F.col("gap_days") > max_gap).select(
        "station_code", "gap_start", "gap_end", "gap_days"
    )


def _median_from_counts(values: DataFrame, group: list[str], value: str) -> DataFrame:
    """Exact median per group from (group, value, cnt) rows; an even count takes
    the mean of the two middle values.  Works on the value histogram, so no
    group's raw rows are gathered in one place."""
    w = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    hist = values.withColumn("cum", F.sum("cnt").over(w)).withColumn(
        "n", F.sum("cnt").over(Window.partitionBy(*group))
    )
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.ceil((F.col("n") + 1) / 2)
    at_lo = F.min(F.when(F.col("cum") >= lo, F.col(value)))
    at_hi = F.min(F.when(F.col("cum") >= hi, F.col(value)))
    return hist.groupBy(*group).agg(((at_lo + at_hi) / 2).alias("median"))


def abundance_outliers(obs: DataFrame, threshold: float = 5.0) -> DataFrame:
    p = present(obs).withColumn("x", F.log10(F.lit(1.0) + F.col("individualCount")))
    g = ["station_code", "accepted"]
    med = _median_from_counts(p.groupBy(*g, "x").agg(F.count("*").alias("cnt")), g, "x")
    dev = p.join(med, g).withColumn("d", F.abs(F.col("x") - F.col("median")))
    mad = _median_from_counts(
        dev.groupBy(*g, "d").agg(F.count("*").alias("cnt")), g, "d"
    ).withColumnRenamed("median", "mad")
    scored = dev.join(mad, g).filter(F.col("mad") > 0).withColumn(
        "robust_z", (F.col("x") - F.col("median")) / (F.lit(1.4826) * F.col("mad"))
    )
    return scored.filter(F.abs("robust_z") > threshold).select(
        "workbook",
        "eventID",
        "eventDate",
        "scientificName",
        "lifeStage",
        "individualCount",
        "station_code",
        F.col("accepted").alias("accepted_name"),
        "robust_z",
    )


def abundance_quantiles(obs: DataFrame, accuracy: int = 10000) -> DataFrame:
    p = present(obs)
    q = F.percentile_approx("individualCount", [0.5, 0.9], accuracy)
    return p.groupBy("station_code", "accepted").agg(F.count("*").alias("n"), q.alias("q")).select(
        "station_code",
        F.col("accepted").alias("accepted_name"),
        "n",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
    )


COOCCURRENCE_SCHEMA = "taxon_a string, taxon_b string, n_both bigint"


def taxon_cooccurrence(obs: DataFrame, min_events: int = 1, events_per_block: int = 2000) -> DataFrame:
    """Events shared by each pair of present taxa, with Jaccard similarity.

    Events are hashed into blocks of about ``events_per_block``; each block's
    taxon-by-taxon count matrix is one matrix product, so pair counts leave a
    block already summed, and blocks are then added up per pair.
    """
    def pair_counts(pdf):
        """Per block of events: events shared by each pair of taxa (a < b)."""
        import numpy as np
        import pandas as pd

        if pdf.empty:
            return pd.DataFrame({"taxon_a": [], "taxon_b": [], "n_both": []})
        ev = pd.MultiIndex.from_frame(
            pdf[["workbook", "eventID", "eventDate"]].fillna("\u0000").astype(str)
        )
        e_codes, _ = pd.factorize(ev)
        taxa = np.array(sorted(pdf["accepted"].unique()), dtype=object)
        t_codes = np.searchsorted(taxa, pdf["accepted"].to_numpy(dtype=object))
        x = np.zeros((e_codes.max() + 1, len(taxa)), dtype=np.int32)
        x[e_codes, t_codes] = 1
        both = x.T @ x
        a, b = np.nonzero(np.triu(both, 1))
        return pd.DataFrame({"taxon_a": taxa[a], "taxon_b": taxa[b], "n_both": both[a, b].astype("int64")})

    pres = present(obs).select(*EVENT, "accepted").distinct()
    per_taxon = pres.groupBy("accepted").agg(F.count("*").alias("n"))
    n_events = pres.select(*EVENT).distinct().count()
    blocks = max(1, -(-n_events // events_per_block))
    block = F.pmod(F.xxhash64(*EVENT), F.lit(blocks))
    pairs = (
        pres.withColumn("eventDate", F.col("eventDate").cast("string"))
        .withColumn("block", block)
        .groupBy("block")
        .applyInPandas(pair_counts, COOCCURRENCE_SCHEMA)
        .groupBy("taxon_a", "taxon_b")
        .agg(F.sum("n_both").alias("n_both"))
        .filter(F.col("n_both") >= min_events)
    )
    na = per_taxon.select(F.col("accepted").alias("taxon_a"), F.col("n").alias("n_a"))
    nb = per_taxon.select(F.col("accepted").alias("taxon_b"), F.col("n").alias("n_b"))
    out = pairs.join(na, "taxon_a").join(nb, "taxon_b")
    return out.select(
        "taxon_a",
        "taxon_b",
        "n_both",
        "n_a",
        "n_b",
        (F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))).alias("jaccard"),
    )


def abundance_forecast(obs: DataFrame, min_years_for_trend: int = 3) -> DataFrame:
    """Next-season density of each resolved taxon per station and calendar month.

    For every station, taxon seen there and calendar month with events, the
    yearly series L = log10(1 + mean event density in that month) is fitted by
    least squares against the year (with at least ``min_years_for_trend``
    years; otherwise its mean is used) and projected to the month's next
    occurrence after the station's last sampling date.
    """
    events = _station_events(obs).withColumn("year", F.year("eventDate")).withColumn(
        "month", F.month("eventDate")
    )
    ym = events.groupBy("station_code", "year", "month").agg(F.count("*").alias("n_events"))
    last = events.groupBy("station_code").agg(F.max("eventDate").alias("last_date"))
    taxa = obs.filter(F.col("accepted").isNotNull()).select("station_code", "accepted").distinct()
    sums = taxon_totals(obs, F.year("eventDate").alias("year"), F.month("eventDate").alias("month"))
    series = (
        taxa.join(ym, "station_code")
        .join(sums, ["station_code", "accepted", "year", "month"], "left")
        .withColumn("L", F.log10(F.lit(1.0) + F.coalesce("total", F.lit(0.0)) / F.col("n_events")))
    )
    fit = series.groupBy("station_code", "accepted", "month").agg(
        F.count("*").alias("n_years"),
        F.avg("L").alias("mean_l"),
        F.avg(F.when(F.col("L").isNotNull(), F.col("year"))).alias("mean_year"),
        F.regr_slope("L", "year").alias("slope"),
    )
    fit = fit.join(last, "station_code")
    last_year, last_month = F.year("last_date"), F.month("last_date")
    target = F.when(F.col("month") > last_month, last_year).otherwise(last_year + 1)
    use_trend = (F.col("n_years") >= min_years_for_trend) & F.col("slope").isNotNull()
    level = F.when(
        use_trend, F.col("mean_l") + F.col("slope") * (target - F.col("mean_year"))
    ).otherwise(F.col("mean_l"))
    return fit.select(
        "station_code",
        F.col("accepted").alias("accepted_name"),
        F.col("month").cast("int"),
        target.cast("int").alias("forecast_year"),
        F.col("n_years").cast("bigint"),
        F.when(use_trend, F.lit("trend")).otherwise(F.lit("mean")).alias("method"),
        F.greatest(F.pow(F.lit(10.0), level) - 1, F.lit(0.0)).alias("forecast_density"),
    )


def frequent_raw_names(rows: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Raw taxon texts labelling at least ``min_share`` of all matrix rows.

    ``rows`` has one row per matrix row with its name.  Counts are exact: the
    aggregation combines map-side, so a name used by a third of all rows costs
    no more than any other.
    """
    total = rows.select(F.count("*")).scalar()
    counts = rows.groupBy("name").agg(F.count("*").alias("est_rows"))
    return counts.filter(F.col("est_rows") >= F.lit(min_share) * total)
