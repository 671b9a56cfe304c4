SELECT sidoname, stationname, event_time, pm25, pm10, collected_at
FROM timely_rows
WHERE sidoname IS NOT NULL AND stationname IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sidoname, stationname, event_time
    ORDER BY collected_at, pm25 DESC NULLS LAST, pm10 DESC NULLS LAST
) = 1
