WITH counted AS (
    SELECT
        station_name, count(*) FILTER (registered) AS n_ids,
        count(*) FILTER (NOT registered) AS n_rows,
        regexp_replace(trim(lower(strip_accents(station_name)), ' '), ' +', ' ', 'g') AS folded
    FROM (
        SELECT station_name, true AS registered FROM stations
        UNION ALL
        SELECT station_name, false FROM readings
    )
    GROUP BY station_name
), matched AS (
    SELECT *, min(station_name) FILTER (n_ids > 0) OVER (PARTITION BY folded) AS spelling
    FROM counted
)
SELECT
    station_name, n_ids, n_rows, if(n_ids > 0, station_name, spelling) AS registry_name,
    CASE
        WHEN n_ids > 1 THEN 'shared'
        WHEN n_rows = 0 THEN 'no_history'
        WHEN n_ids = 1 THEN 'ok'
        WHEN spelling IS NOT NULL THEN 'respelled'
        ELSE 'unlisted'
    END AS status
FROM matched
