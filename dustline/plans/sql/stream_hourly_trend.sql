SELECT
    event_hour AS hour,
    round(avg(pm10)::DECIMAL(38, 10), 2)::DOUBLE AS avg_pm10,
    round(avg(pm25)::DECIMAL(38, 10), 2)::DOUBLE AS avg_pm25,
    count(*) AS n
FROM timely_rows
GROUP BY event_hour
