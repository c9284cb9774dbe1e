SELECT station_name, observed_at, level_m, rain_mm FROM readings
UNION ALL
SELECT * FROM inserted
