SELECT sidoname, stationname, collected_at, CASE WHEN pm25 > 35 THEN 'raised' ELSE 'cleared' END AS kind, pm25
FROM (
    SELECT sidoname, stationname, collected_at, max(pm25) AS pm25
    FROM station_rows WHERE pm25 IS NOT NULL GROUP BY ALL
)
QUALIFY (pm25 > 35) != lag(pm25 > 35, 1, false) OVER (PARTITION BY sidoname, stationname ORDER BY collected_at)
