SELECT
    hour,
    avg_pm10::DOUBLE AS avg_pm10, low10::DOUBLE AS base_pm10,
    avg_pm25::DOUBLE AS avg_pm25, low25::DOUBLE AS base_pm25,
    CASE WHEN low25 > 0 THEN t.avg_pm25 < 3 * low25 END AS coarse
FROM (
    SELECT *, min(avg_pm10) OVER earlier AS low10, min(avg_pm25) OVER earlier AS low25
    FROM week_trend
    WINDOW earlier AS (ORDER BY hour RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
) t
WHERE low10 > 0 AND t.avg_pm10 >= 3 * low10
