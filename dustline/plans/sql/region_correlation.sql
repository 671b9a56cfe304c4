SELECT
    sidoname, collected_date, x, y,
    CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN round(corr(a, b), 3) END AS r,
    count(a) AS n
FROM (
    SELECT
        sidoname, collected_at::DATE AS collected_date, px.pollutant AS x, py.pollutant AS y,
        CASE WHEN six[py.slot] IS NOT NULL THEN six[px.slot] END AS a,
        CASE WHEN six[px.slot] IS NOT NULL THEN six[py.slot] END AS b
    FROM (SELECT sidoname, collected_at, [so2, co, o3, no2, pm10, pm25] AS six FROM parsed),
        pollutants px, pollutants py
    WHERE px.pollutant < py.pollutant
)
GROUP BY sidoname, collected_date, x, y
