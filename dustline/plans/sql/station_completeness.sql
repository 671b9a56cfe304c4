WITH sensor_rows AS (
    SELECT
        sidoname, stationname, pollutant, collected_at,
        [so2, co, o3, no2, pm10, pm25][slot] AS value,
        nullif(nullif(trim([so2flag, coflag, o3flag, no2flag, pm10flag, pm25flag][slot], ' '), ''), '-') AS flag
    FROM station_rows, pollutants
),
sensors AS (
    SELECT
        sidoname, stationname, pollutant, min(collected_at) AS first_seen, max(collected_at) AS last_seen,
        count(DISTINCT collected_at) FILTER (value IS NOT NULL) AS delivered,
        count(DISTINCT collected_at) FILTER (flag IS NOT NULL) AS flagged
    FROM sensor_rows GROUP BY ALL
),
flags AS (
    SELECT sidoname, stationname, pollutant, first(flag ORDER BY seen DESC, flag) AS top_flag
    FROM (
        SELECT sidoname, stationname, pollutant, flag, count(DISTINCT collected_at) AS seen
        FROM sensor_rows WHERE flag IS NOT NULL GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT
    sidoname, stationname, pollutant, expected, delivered, delivered / expected AS completeness, flagged, top_flag
FROM (
    SELECT *, (
        SELECT count(*) FROM (SELECT DISTINCT collected_at FROM measurements)
        WHERE collected_at BETWEEN first_seen AND last_seen
    ) AS expected
    FROM sensors
)
LEFT JOIN flags USING (sidoname, stationname, pollutant)
