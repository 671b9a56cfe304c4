SELECT
    x AS pollutant,
    round(max(r) FILTER (y = 'so2'), 3) AS so2,
    round(max(r) FILTER (y = 'co'), 3) AS co,
    round(max(r) FILTER (y = 'o3'), 3) AS o3,
    round(max(r) FILTER (y = 'no2'), 3) AS no2,
    round(max(r) FILTER (y = 'pm10'), 3) AS pm10,
    round(max(r) FILTER (y = 'pm25'), 3) AS pm25
FROM week_correlation
GROUP BY x, x_slot
ORDER BY x_slot
