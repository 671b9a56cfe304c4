SELECT
    sidoname, stationname, event_time, so2, co, o3, no2, pm10, pm25, collected_at,
    count(*) OVER (PARTITION BY sidoname, stationname, event_time) AS copies
FROM station_rows
WHERE event_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sidoname, stationname, event_time
    ORDER BY collected_at DESC, so2 DESC NULLS LAST, co DESC NULLS LAST, o3 DESC NULLS LAST,
        no2 DESC NULLS LAST, pm10 DESC NULLS LAST, pm25 DESC NULLS LAST
) = 1
