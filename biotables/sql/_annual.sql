{{resolved_obs}}, years AS (
    SELECT station_code, year(eventDate) AS year, count(*) AS n_events FROM robs_events GROUP BY ALL
), taxa AS (
    SELECT DISTINCT station_code, accepted FROM robs WHERE accepted IS NOT NULL
), sums AS (
    SELECT station_code, accepted, year(eventDate) AS year, sum(density) AS total FROM robs_density GROUP BY ALL
), annual AS (
    SELECT t.station_code, t.accepted, y.year, coalesce(s.total, 0) / y.n_events AS annual_mean,
           -- The log of a non-positive number is undefined: null, as in Spark.
           CASE WHEN 1 + coalesce(s.total, 0) / y.n_events > 0
                THEN log10(1 + coalesce(s.total, 0) / y.n_events) END AS L
    FROM taxa t JOIN years y USING (station_code)
    LEFT JOIN sums s ON s.station_code = t.station_code AND s.accepted = t.accepted AND s.year = y.year
)
