WITH rounded AS (
    SELECT
        *,
        coalesce(try_cast(level_m AS FLOAT)::DOUBLE, 'inf') AS level_float,
        coalesce(try_cast(rain_mm AS FLOAT)::DOUBLE, rain_mm + 'inf'::DOUBLE) AS rain_float
    FROM batch
), decided AS (
    SELECT
        *,
        bool_and(isinf(level_m) OR abs(level_float - level_m) <= 0.0005)
            OVER unit AS level_narrowed,
        bool_and(rain_mm IS NULL OR isinf(rain_mm) OR abs(rain_float - rain_mm) <= 0.0005)
            OVER unit AS rain_narrowed
    FROM rounded
    WINDOW unit AS (PARTITION BY run_id, station_id)
)
SELECT
    run_id, station_id, observed_at,
    if(level_narrowed, level_float, level_m) AS level_m,
    if(rain_narrowed, rain_float, rain_mm) AS rain_mm,
    level_narrowed, rain_narrowed
FROM decided
