WITH steps AS (
    SELECT *, date_sub('second', gap_start, gap_end) AS gap_s
    FROM (
        SELECT
            station_name,
            lag(observed_at) OVER (PARTITION BY station_name ORDER BY observed_at) AS gap_start,
            observed_at AS gap_end
        FROM merged
    )
    WHERE gap_start IS NOT NULL
), cadences AS (
    SELECT station_name, first(gap_s ORDER BY n DESC, gap_s) AS cadence_s
    FROM (SELECT station_name, gap_s, count(*) AS n FROM steps GROUP BY ALL)
    GROUP BY station_name
)
SELECT * FROM steps JOIN cadences USING (station_name) WHERE gap_s > greatest(3600, 2 * cadence_s)
