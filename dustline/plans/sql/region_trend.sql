SELECT
    collected_at,
    round(avg(pm25)::DECIMAL(38, 10), 2)::DOUBLE AS avg_pm25,
    round(avg(pm10)::DECIMAL(38, 10), 2)::DOUBLE AS avg_pm10,
    round(avg(khai)::DECIMAL(38, 10), 1)::DOUBLE AS avg_khai
FROM parsed
WHERE sidoname = '서울'
GROUP BY collected_at
ORDER BY collected_at
