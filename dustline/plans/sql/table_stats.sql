SELECT
    'measurements' AS table_name,
    (SELECT count(*) FROM measurements) AS row_count,
    (SELECT count(*)::INTEGER FROM (DESCRIBE measurements)) AS column_count
UNION ALL
SELECT
    'daily_measurements' AS table_name,
    (SELECT count(*) FROM daily_measurements) AS row_count,
    (SELECT count(*)::INTEGER FROM (DESCRIBE daily_measurements)) AS column_count
UNION ALL
SELECT
    'manual_rows' AS table_name,
    (SELECT count(*) FROM manual_rows) AS row_count,
    (SELECT count(*)::INTEGER FROM (DESCRIBE manual_rows)) AS column_count
