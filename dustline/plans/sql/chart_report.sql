SELECT 'bar' AS chart, sidoname AS x, 'pm25' AS series, avg_pm25 AS value FROM day_ranking
UNION ALL
SELECT 'line', strftime(hour, '%Y-%m-%d %H:00'), unnest(['pm10', 'pm25']), unnest([avg_pm10, avg_pm25])::DOUBLE
FROM week_trend
UNION ALL
SELECT 'heatmap', x, y, round(r, 3) FROM week_correlation
