SELECT
    sidoname, stationname,
    max(pm25) AS max_pm25, max(pm10) AS max_pm10, max(no2) AS max_no2, max(o3) AS max_o3
FROM parsed
GROUP BY ALL
ORDER BY max_pm25 DESC NULLS LAST, sidoname NULLS LAST, stationname NULLS LAST
LIMIT 10
