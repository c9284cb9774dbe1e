SELECT
    m.station_name, m.observed_at, m.level_m, e.observed_at AS earlier_at,
    e.level_m AS earlier_level_m, round(m.level_m - e.level_m, 3) AS change_m
FROM merged m
ASOF JOIN merged e
    ON e.station_name = m.station_name AND m.observed_at - INTERVAL 24 HOUR >= e.observed_at
WHERE epoch_us(m.observed_at) - epoch_us(e.observed_at) <= 30 * 3600e6 AND abs(change_m) > 0.5
