SELECT
    sidoname,
    avg_pm25,
    CASE WHEN avg_pm25 < 15 THEN 'below' WHEN avg_pm25 <= 35 THEN 'within' WHEN avg_pm25 > 35 THEN 'above' END AS band
FROM day_ranking
