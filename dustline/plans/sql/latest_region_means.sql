SELECT
    sidoname,
    round(avg(pm10)::DECIMAL(38, 10), 2)::DOUBLE AS avg_pm10,
    round(avg(pm25)::DECIMAL(38, 10), 2)::DOUBLE AS avg_pm25,
    round(avg(so2)::DECIMAL(38, 10), 4)::DOUBLE AS avg_so2,
    round(avg(no2)::DECIMAL(38, 10), 4)::DOUBLE AS avg_no2,
    round(avg(o3)::DECIMAL(38, 10), 4)::DOUBLE AS avg_o3,
    round(avg(co)::DECIMAL(38, 10), 3)::DOUBLE AS avg_co,
    round(avg(khai)::DECIMAL(38, 10), 1)::DOUBLE AS avg_khai,
    count(*) AS n
FROM latest_snapshot
GROUP BY sidoname
ORDER BY avg_pm25 DESC NULLS LAST, sidoname
