SELECT station_name, observed_date, rain_mm, if(faded < 0.000001, 0, faded) AS wetness_mm
FROM (
    SELECT
        station_name, d.observed_date, d.rain_mm,
        sum(e.rain_mm * pow(0.9, d.observed_date - e.observed_date)) AS faded
    FROM station_days d JOIN station_days e USING (station_name)
    WHERE e.observed_date <= d.observed_date AND d.rain_mm IS NOT NULL
    GROUP BY ALL
)
