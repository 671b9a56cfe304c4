WITH named AS (FROM day_ranking WHERE sidoname IS NOT NULL AND avg_pm25 IS NOT NULL)
FROM (
    SELECT 'highest' AS side, row_number() OVER (ORDER BY avg_pm25 DESC, sidoname)::INTEGER AS place, sidoname, avg_pm25
    FROM named
    UNION ALL
    SELECT 'lowest', row_number() OVER (ORDER BY avg_pm25, sidoname)::INTEGER, sidoname, avg_pm25
    FROM named
)
WHERE place <= 2
