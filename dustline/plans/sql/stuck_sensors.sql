SELECT sidoname, stationname, pollutant, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS hours, value
FROM (
    SELECT *, hour - to_hours(row_number() OVER (PARTITION BY sidoname, stationname, pollutant, value ORDER BY hour)) AS run
    FROM hourly_dust
)
GROUP BY sidoname, stationname, pollutant, value, run
HAVING count(*) >= 6
