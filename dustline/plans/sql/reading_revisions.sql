SELECT
    sidoname, stationname, event_time, pollutant,
    arg_min(value, collected_at) AS old_value, arg_max(value, collected_at) AS new_value,
    min(collected_at) AS first_collected, max(collected_at) AS last_collected, count(*) AS collections
FROM (
    SELECT sidoname, stationname, event_time, pollutant, collected_at, max([so2, co, o3, no2, pm10, pm25][slot]) AS value
    FROM station_rows, pollutants WHERE event_time IS NOT NULL GROUP BY ALL
)
WHERE value IS NOT NULL
GROUP BY ALL
HAVING old_value != new_value
