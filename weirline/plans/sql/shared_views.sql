-- The views on which the other statements build.
WITH missing_texts AS (
    SELECT unnest([
        '', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN',
        'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ]) AS cell
), typed_cells AS (
    SELECT
        *,
        coalesce(code_text, '') NOT IN (FROM missing_texts)
            AND coalesce(ts_text, '') NOT IN (FROM missing_texts)
            AND coalesce(value_text, '') NOT IN (FROM missing_texts) AS complete,
        CASE
            WHEN regexp_full_match(
                ts_text, '\d\d?/\d\d?/\d{4}[ \t-\r]+([01]?\d|2[0-3]):[0-5]?\d:([0-5]?\d|60)'
            ) AND NOT regexp_matches(ts_text, '/0000')
            THEN try_strptime(
                regexp_replace(regexp_replace(ts_text, ':\d+$', ''), '[ \t-\r]+', ' '),
                '%d/%m/%Y %H:%M'
            ) + to_seconds(regexp_extract(ts_text, '\d+$')::INT)
        END AS observed_at,
        CASE
            WHEN regexp_full_match(
                value_text, '[+-]?(((\d,?)+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:inf(inity)?))'
            )
            THEN replace(value_text, ',', '')::DOUBLE
        END AS measure
    FROM (SELECT DISTINCT * FROM series_rows)
), valid_cells AS (
    SELECT * FROM typed_cells WHERE complete AND observed_at IS NOT NULL AND isfinite(measure)
), cell_pairs AS (
    SELECT
        l.run_id, l.station_id, l.row_no AS level_row_no, r.row_no AS rain_row_no, l.observed_at,
        l.measure AS level_m, r.measure AS rain_mm,
        l.measure IS NULL OR (r.row_no IS NOT NULL AND r.measure IS NULL) AS bad_number
    FROM (FROM typed_cells WHERE complete AND metric = 'nivel' AND observed_at IS NOT NULL) l
    LEFT JOIN (FROM typed_cells WHERE complete AND metric = 'chuva') r
        USING (run_id, station_id, ts_text)
), accepted_pairs AS (
    SELECT * EXCLUDE (bad_number) FROM cell_pairs
    QUALIFY NOT bool_or(bad_number) OVER (PARTITION BY run_id, station_id)
), batch AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY station_name, observed_at
            ORDER BY run_id, station_order, level_row_no, rain_row_no
        ) AS offer_no
    FROM accepted_pairs JOIN stations USING (station_id)
), inserted AS (
    SELECT station_name, observed_at, level_m, rain_mm
    FROM batch ANTI JOIN readings USING (station_name, observed_at)
    WHERE offer_no = 1
), latest_offers AS (
    SELECT
        station_name, observed_at, level_m,
        CASE WHEN isfinite(rain_mm) AND rain_mm >= 0 THEN rain_mm END AS rain_mm
    FROM batch
    WHERE isfinite(level_m)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY station_name, observed_at
        ORDER BY run_id DESC, station_order, level_row_no, rain_row_no
    )
), merged AS (
    SELECT
        station_name, observed_at, observed_at::DATE AS observed_date, max(level_m) AS level_m,
        max(rain_mm) FILTER (isfinite(rain_mm) AND rain_mm >= 0) AS rain_mm, count(*) AS n_merged
    FROM readings
    WHERE isfinite(level_m)
    GROUP BY station_name, observed_at
), station_days AS (
    SELECT
        station_name, observed_date, count(*) AS n_readings,
        arg_min(level_m, observed_at) AS first_level_m,
        arg_max(level_m, observed_at) AS last_level_m,
        min(level_m) AS min_level_m, max(level_m) AS max_level_m,
        first(observed_at ORDER BY level_m DESC, observed_at) AS max_at,
        median(level_m) AS median_level_m, sum(rain_mm) AS rain_mm, count(rain_mm) AS n_rain
    FROM merged
    GROUP BY station_name, observed_date
), rain_events AS (
    SELECT
        station_name, min(observed_at) AS start_at, max(observed_at) AS end_at, count(*) AS n_wet,
        sum(rain_mm) AS rain_mm, max(rain_mm) AS max_rain_mm
    FROM (
        SELECT *, count_if(begins) OVER (PARTITION BY station_name ORDER BY observed_at) AS event
        FROM (
            SELECT
                *, coalesce(observed_at > lag(observed_at) OVER w + INTERVAL 6 HOUR, true) AS begins
            FROM merged
            WHERE rain_mm > 0
            WINDOW w AS (PARTITION BY station_name ORDER BY observed_at)
        )
    )
    GROUP BY station_name, event
), landed_pages AS (
    SELECT DISTINCT
        *, coalesce(http_status = 200 AND fetch_error IS NULL AND html <> '', false) AS delivered
    FROM raw_pages
)
