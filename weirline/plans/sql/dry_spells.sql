SELECT
    station_name, min(observed_date) AS start_date, max(observed_date) AS end_date,
    count(*)::INT AS n_days, arg_min(first_level_m, observed_date) AS start_level_m,
    arg_max(last_level_m, observed_date) AS end_level_m
FROM (
    SELECT *, observed_date - (row_number() OVER w)::INT AS spell
    FROM station_days
    WHERE round(rain_mm, 2) < 1
    WINDOW w AS (PARTITION BY station_name ORDER BY observed_date)
)
GROUP BY station_name, spell
HAVING n_days >= 3
