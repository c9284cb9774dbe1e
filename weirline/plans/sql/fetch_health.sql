SELECT *, n_pages / sum(n_pages) OVER (PARTITION BY run_id, metric) AS page_share
FROM (
    SELECT
        run_id, metric,
        CASE
            WHEN fetch_error IS NOT NULL OR http_status IS NULL THEN 'transport_error'
            WHEN http_status <> 200 THEN 'http_' || http_status
            WHEN delivered THEN 'delivered'
            ELSE 'empty'
        END AS outcome,
        count(*) AS n_pages, coalesce(sum(strlen(html)), 0)::BIGINT AS n_bytes
    FROM landed_pages
    GROUP BY ALL
)
