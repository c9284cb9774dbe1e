SELECT
    run_id, station_id, metric, as_of::DATE - 1 AS start_date, as_of::DATE AS end_date,
    'https://gauges.invalid/export?id=' || station_id || '&data1=' || start_date
        || '&data2=' || end_date || '&tipo=' || metric AS url
FROM collection_runs, stations, (VALUES ('nivel'), ('chuva')) AS metrics (metric)
