SELECT *, CASE WHEN r IS NOT NULL THEN rank() OVER (ORDER BY abs(r) DESC NULLS LAST)::INTEGER END AS place
FROM (SELECT x, y, round(r, 3) AS r, n FROM week_correlation WHERE x < y)
ORDER BY place NULLS LAST, x, y
