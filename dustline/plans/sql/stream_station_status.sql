FROM (
    SELECT sidoname, stationname, min(collected_at) AS first_seen, max(collected_at) AS last_seen
    FROM station_rows GROUP BY ALL
)
LEFT JOIN (
    SELECT sidoname, stationname, event_time, pm25
    FROM station_rows
    WHERE pm25 IS NOT NULL AND event_time <= collected_at
    QUALIFY row_number() OVER (
        PARTITION BY sidoname, stationname ORDER BY event_time DESC, collected_at DESC, pm25 DESC
    ) = 1
) USING (sidoname, stationname)
