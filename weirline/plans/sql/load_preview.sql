SELECT
    run_id, station_id, count(*) AS n_offered, count(is_stored) AS n_stored,
    count(*) FILTER (is_stored IS NULL AND offer_no = 1) AS n_new,
    count(*) FILTER (is_stored IS NULL AND offer_no > 1) AS n_repeated
FROM batch
LEFT JOIN (SELECT DISTINCT station_name, observed_at, true AS is_stored FROM readings)
    USING (station_name, observed_at)
GROUP BY run_id, station_id
