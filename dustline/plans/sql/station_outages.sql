WITH collections AS (
    SELECT collected_at, row_number() OVER in_time AS place, lead(collected_at) OVER in_time AS next_at
    FROM (SELECT DISTINCT collected_at FROM measurements)
    WINDOW in_time AS (ORDER BY collected_at)
),
grid AS (
    FROM (SELECT sidoname, stationname, min(collected_at) AS first_seen FROM station_rows GROUP BY ALL)
    JOIN collections ON collected_at >= first_seen
),
down AS (
    SELECT *, place - row_number() OVER (PARTITION BY sidoname, stationname ORDER BY place) AS run
    FROM grid ANTI JOIN (FROM station_rows WHERE coalesce(so2, co, o3, no2, pm10, pm25) IS NOT NULL)
        USING (sidoname, stationname, collected_at)
)
SELECT
    sidoname, stationname, min(collected_at) AS down_from, max(collected_at) AS down_to,
    count(*) AS collections, last(next_at ORDER BY place) AS recovered_at
FROM down
GROUP BY sidoname, stationname, run
