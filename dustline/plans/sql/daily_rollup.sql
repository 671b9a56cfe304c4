SELECT
    event_date,
    CASE grouping(sidoname, stationname) WHEN 0 THEN 'station' WHEN 1 THEN 'region' ELSE 'nation' END AS scope,
    sidoname,
    stationname,
    count(DISTINCT station) AS stations,
    count(*) AS station_hours,
    avg(pm25) AS avg_pm25,
    max(pm25) AS max_pm25,
    count(*) FILTER (pm25 > 35) AS hours_above
FROM (SELECT *, hour::DATE AS event_date, (sidoname, stationname) AS station FROM hourly_pm25)
GROUP BY event_date, ROLLUP (sidoname, stationname)
