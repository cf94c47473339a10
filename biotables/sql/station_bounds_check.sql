SELECT station_code, decimal_latitude, decimal_longitude,
       (decimal_latitude BETWEEN 30 AND 46) AND (decimal_longitude BETWEEN -6 AND 36) AS in_bounds
FROM stations
