SELECT
    *,
    CASE WHEN avg_pm25 IS NOT NULL
        THEN rank() OVER (PARTITION BY as_of ORDER BY avg_pm25 DESC NULLS LAST)::INTEGER END AS place
FROM (
    SELECT as_of, sidoname, round(avg(pm25)::DECIMAL(38, 10), 2)::DOUBLE AS avg_pm25, count(*) AS n
    FROM (SELECT DISTINCT collected_at AS as_of FROM measurements)
    JOIN parsed ON collected_at BETWEEN as_of - INTERVAL 24 HOUR AND as_of
    WHERE pm25value IS NOT NULL
    GROUP BY ALL
)
