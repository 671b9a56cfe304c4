SELECT x, y, round(r, 3) AS r, n FROM week_correlation
