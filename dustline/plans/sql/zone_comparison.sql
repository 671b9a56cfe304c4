SELECT *, avg_pm25 / nullif(national_pm25, 0) AS ratio
FROM (
    SELECT
        zone_name, count(DISTINCT sidoname) AS regions, count(*) AS n, avg(pm25) AS avg_pm25,
        (SELECT avg(pm25) FROM last_day) AS national_pm25
    FROM last_day LEFT JOIN region_zones USING (sidoname)
    WHERE pm25 IS NOT NULL
    GROUP BY zone_name
)
