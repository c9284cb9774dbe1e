WITH neighbourhoods AS (
    SELECT *, list(level_m) OVER w AS around, median(level_m) OVER w AS median_m
    FROM merged
    WINDOW w AS (
        PARTITION BY station_name ORDER BY observed_at ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING
    )
), spreads AS (
    SELECT *, list_median([abs(m - median_m) FOR m IN around]) AS spread_m
    FROM neighbourhoods
    WHERE len(around) = 7
)
SELECT station_name, observed_at, level_m, median_m, spread_m
FROM spreads
WHERE abs(level_m - median_m) > greatest(0.3, 6 * spread_m)
