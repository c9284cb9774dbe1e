WITH judged AS (
    SELECT
        *,
        CASE
            WHEN station_name IS NULL OR metric NOT IN ('nivel', 'chuva') THEN 'unplanned'
            WHEN NOT complete THEN 'incomplete'
            WHEN observed_at IS NULL THEN 'bad_time'
            WHEN NOT bool_or(complete AND metric = 'nivel')
                OVER (PARTITION BY run_id, station_id, ts_text) THEN 'unmatched_rain'
            WHEN measure IS NULL THEN 'bad_number'
        END AS own_reason
    FROM typed_cells LEFT JOIN stations USING (station_id)
)
SELECT
    run_id, station_id, metric, row_no, code_text, ts_text, value_text,
    coalesce(
        own_reason,
        if(bool_or(own_reason = 'bad_number') OVER unit, 'unit_failed', NULL)
    ) AS reason
FROM judged
WINDOW unit AS (PARTITION BY run_id, station_id)
QUALIFY reason IS NOT NULL
