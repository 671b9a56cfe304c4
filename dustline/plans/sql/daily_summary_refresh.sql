SELECT
    event_time::DATE AS event_date,
    sidoname,
    count(*) AS n,
    count(*) FILTER (collected_at::DATE = (SELECT max(collected_at)::DATE FROM measurements)) AS new_rows,
    avg(pm10) AS avg_pm10,
    avg(pm25) AS avg_pm25,
    max(pm25) AS max_pm25
FROM parsed
WHERE event_time IS NOT NULL
GROUP BY 1, 2
