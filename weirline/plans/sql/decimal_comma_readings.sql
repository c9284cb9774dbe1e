WITH comma_stations AS (
    SELECT station_id
    FROM typed_cells
    GROUP BY station_id
    HAVING count(*) FILTER (regexp_matches(value_text, '\d,\d\d?$'))
        > count(*) FILTER (regexp_matches(value_text, '\d\.\d\d?$'))
), swapped AS (
    SELECT
        run_id, station_id, metric, row_no, ts_text, observed_at,
        CASE
            WHEN regexp_full_match(
                value_text, '[+-]?(((\d\.?)+(,\d*)?|,\d+)([eE][+-]?\d+)?|(?i:inf(inity)?))'
            )
            THEN replace(replace(value_text, '.', ''), ',', '.')::DOUBLE
        END AS measure
    FROM typed_cells SEMI JOIN comma_stations USING (station_id)
    WHERE complete AND observed_at IS NOT NULL
)
SELECT run_id, station_id, station_name, l.observed_at, l.measure AS level_m, r.measure AS rain_mm
FROM (FROM swapped WHERE metric = 'nivel') l
LEFT JOIN (FROM swapped WHERE metric = 'chuva') r USING (run_id, station_id, ts_text)
JOIN stations USING (station_id)
QUALIFY NOT bool_or(l.measure IS NULL OR (r.row_no IS NOT NULL AND r.measure IS NULL))
    OVER (PARTITION BY run_id, station_id)
