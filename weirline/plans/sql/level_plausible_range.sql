WITH RECURSIVE passes (station_name, pass, levels, mean_m, deviation) AS (
    SELECT station_name, 0, list(level_m), avg(level_m), stddev_pop(level_m)
    FROM merged
    GROUP BY station_name
    UNION ALL
    SELECT station_name, pass + 1, kept, list_avg(kept), list_stddev_pop(kept)
    FROM (
        SELECT
            *,
            [m FOR m IN levels IF abs(m - mean_m) <= greatest(3.0000000003 * deviation, 0.01)]
                AS kept
        FROM passes
    )
    WHERE len(kept) < len(levels)
)
SELECT
    station_name, min(len(levels)) AS n_kept, max(len(levels)) - n_kept AS n_discarded,
    max(pass) AS n_rounds, max(list_min(levels)) AS low_m, min(list_max(levels)) AS high_m,
    arg_max(mean_m, pass) AS mean_m
FROM passes
GROUP BY station_name
