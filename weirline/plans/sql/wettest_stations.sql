SELECT
    observed_date,
    (row_number() OVER (PARTITION BY observed_date ORDER BY total DESC, station_name))::INT
        AS rank_no,
    station_name, total AS rain_mm, count(*) OVER (PARTITION BY observed_date) AS n_wet_stations
FROM (SELECT station_name, observed_date, round(rain_mm, 2) AS total FROM station_days)
WHERE total > 0
QUALIFY rank_no <= 10
