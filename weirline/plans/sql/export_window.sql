SELECT station_name, date_trunc('second', observed_at) AS observed_at, level_m, rain_mm
FROM merged
WHERE observed_date BETWEEN DATE '2024-02-24' AND DATE '2024-02-25'
