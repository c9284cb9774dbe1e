SELECT
    station_name, period_label, count(DISTINCT counted_name) AS n_stations, count(*) AS n_days,
    count(*) FILTER (total >= 1) AS n_wet_days, sum(total) AS rain_mm, max(total) AS max_day_mm
FROM (
    SELECT
        station_name, station_name AS counted_name, round(rain_mm, 2) AS total,
        unnest([strftime(observed_date, '%Y-%m'), strftime(observed_date, '%Y'), 'all'])
            AS period_label
    FROM station_days
    WHERE rain_mm IS NOT NULL
)
GROUP BY GROUPING SETS ((station_name, period_label), (period_label))
