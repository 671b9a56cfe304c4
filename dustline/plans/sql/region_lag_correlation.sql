WITH series AS (
    SELECT sidoname, event_hour AS hour, avg(pm10) AS mean
    FROM parsed WHERE sidoname IS NOT NULL AND event_hour IS NOT NULL AND pm10 IS NOT NULL GROUP BY ALL
)
SELECT
    a.sidoname AS leader, b.sidoname AS follower, date_diff('hour', a.hour, b.hour)::INTEGER AS lag_hours,
    CASE WHEN min(a.mean) < max(a.mean) AND min(b.mean) < max(b.mean) THEN round(corr(a.mean, b.mean), 3) END AS r,
    count(*) AS n
FROM series a JOIN series b ON a.sidoname != b.sidoname AND b.hour BETWEEN a.hour AND a.hour + INTERVAL 12 HOUR
GROUP BY 1, 2, 3
HAVING n >= 2
