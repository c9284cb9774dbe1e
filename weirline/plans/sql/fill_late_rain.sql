SELECT station_name, observed_at, m.level_m, b.rain_mm, run_id
FROM batch b JOIN merged m USING (station_name, observed_at)
WHERE m.rain_mm IS NULL AND isfinite(b.rain_mm) AND b.rain_mm >= 0
QUALIFY offer_no = min(offer_no) OVER (PARTITION BY station_name, observed_at)
