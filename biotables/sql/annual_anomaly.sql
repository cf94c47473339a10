WITH {{annual}}
SELECT station_code, accepted AS accepted_name, CAST(year AS INTEGER) AS year, annual_mean,
       L - avg(L) OVER (PARTITION BY station_code, accepted) AS anomaly
FROM annual
