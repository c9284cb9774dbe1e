SELECT
    station_name, observed_at,
    sum(rain_mm) OVER (w RANGE 3599999999 PRECEDING) AS rain_1h_mm,
    sum(rain_mm) OVER (w RANGE 86399999999 PRECEDING) AS rain_24h_mm,
    sum(rain_mm) OVER (w RANGE 259199999999 PRECEDING) AS rain_72h_mm
FROM merged
WINDOW w AS (PARTITION BY station_name ORDER BY epoch_us(observed_at))
