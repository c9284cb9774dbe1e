WITH newest AS (
    SELECT station_id, metric, observed_at, first(measure ORDER BY run_id DESC, row_no) AS measure
    FROM valid_cells
    GROUP BY station_id, metric, observed_at
), levels AS (
    SELECT station_id, observed_at, measure AS level_m FROM newest WHERE metric = 'nivel'
), candidates AS (
    SELECT
        r.station_id, r.observed_at AS rain_at, r.measure,
        unnest([earlier.observed_at, later.observed_at]) AS observed_at
    FROM (FROM newest WHERE metric = 'chuva' AND measure >= 0) r
    ASOF LEFT JOIN levels earlier
        ON earlier.station_id = r.station_id AND earlier.observed_at <= r.observed_at
    ASOF LEFT JOIN levels later
        ON later.station_id = r.station_id AND later.observed_at >= r.observed_at
), assigned AS (
    SELECT *, abs(epoch_us(observed_at) - epoch_us(rain_at)) AS distance
    FROM candidates
    WHERE distance <= 300e6
    QUALIFY row_number() OVER (PARTITION BY station_id, rain_at ORDER BY distance, observed_at) = 1
)
SELECT station_id, observed_at, level_m, count(measure) AS n_rain, sum(measure) AS rain_mm
FROM levels LEFT JOIN assigned USING (station_id, observed_at)
GROUP BY ALL
