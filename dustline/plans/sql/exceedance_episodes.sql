SELECT
    sidoname, stationname, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS hours,
    max(pm25) AS peak_pm25, first(hour ORDER BY pm25 DESC, hour) AS peak_hour, avg(pm25) AS avg_pm25
FROM (
    SELECT *, hour - to_hours(row_number() OVER (PARTITION BY sidoname, stationname ORDER BY hour)) AS run
    FROM hourly_pm25 WHERE pm25 > 35
)
GROUP BY sidoname, stationname, run
