FROM daily_measurements
UNION ALL BY NAME
FROM manual_rows
