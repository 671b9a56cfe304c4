WITH sightings AS (
    SELECT sidoname, stationname, collected_at, min(mangname) AS mangname
    FROM station_rows WHERE mangname IS NOT NULL GROUP BY ALL
),
runs AS (
    SELECT sidoname, stationname, mangname, min(collected_at) AS valid_from, max(collected_at) AS last_seen
    FROM (
        SELECT *, row_number() OVER (PARTITION BY sidoname, stationname ORDER BY collected_at)
            - row_number() OVER (PARTITION BY sidoname, stationname, mangname ORDER BY collected_at) AS run
        FROM sightings
    )
    GROUP BY sidoname, stationname, mangname, run
)
SELECT
    sidoname, stationname, (row_number() OVER in_time)::INTEGER AS version, mangname,
    valid_from, lead(valid_from) OVER in_time AS valid_to, last_seen
FROM runs
WINDOW in_time AS (PARTITION BY sidoname, stationname ORDER BY valid_from)
