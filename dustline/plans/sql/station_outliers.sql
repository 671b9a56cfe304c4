WITH deviations AS (
    SELECT *, abs(pm25 - median(pm25) OVER (PARTITION BY sidoname, hour)) AS deviation FROM hourly_pm25
)
SELECT
    sidoname, stationname, count(*) AS hours,
    count(*) FILTER (spread > 0 AND deviation > 5 * spread) AS outlier_hours,
    avg(deviation) AS mean_deviation
FROM (SELECT *, median(deviation) OVER (PARTITION BY sidoname, hour) AS spread FROM deviations)
GROUP BY ALL
