FROM daily_measurements
UNION ALL
SELECT * EXCLUDE (folder_date) FROM staged_rows
