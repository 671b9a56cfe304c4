SELECT
    mangname, hour(event_time)::INTEGER AS hour_of_day, pollutant,
    count(*) AS n, avg(value) AS avg_value, max(value) AS max_value
FROM (SELECT mangname, event_time, pollutant, [so2, co, o3, no2, pm10, pm25][slot] AS value FROM parsed, pollutants)
WHERE event_time IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
