SELECT
    date_trunc('hour', collected_at) - to_hours(age) AS window_start,
    date_trunc('hour', collected_at) + to_hours(24 - age) AS window_end,
    sidoname,
    round(avg(pm25)::DECIMAL(38, 10), 2)::DOUBLE AS avg_pm25,
    count(*) AS n
FROM parsed, range(24) ages(age)
WHERE pm25value IS NOT NULL
GROUP BY 1, 2, 3
