SELECT run_id, station_id, metric, strlen(html)::INT AS n_bytes
FROM landed_pages
QUALIFY 2 = count_if(delivered AND metric IN ('nivel', 'chuva'))
    OVER (PARTITION BY run_id, station_id)
