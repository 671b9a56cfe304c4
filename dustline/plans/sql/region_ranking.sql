FROM day_ranking ORDER BY avg_pm25 DESC NULLS LAST, sidoname
