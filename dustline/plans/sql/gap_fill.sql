SELECT *, false AS filled FROM hourly_pm25
UNION ALL
SELECT sidoname, stationname, hour + to_hours(step), pm25 + (next_pm25 - pm25) * step / span, true
FROM (
    SELECT *, date_diff('hour', hour, lead(hour) OVER in_time) AS span, lead(pm25) OVER in_time AS next_pm25
    FROM hourly_pm25
    WINDOW in_time AS (PARTITION BY sidoname, stationname ORDER BY hour)
)
JOIN range(1, 4) steps(step) ON step < span AND span <= 4
