FROM daily_measurements
UNION ALL BY NAME
SELECT nullif(COLUMNS(*), ''), TIMESTAMP '2025-04-02 18:30:00' AS collected_at FROM manual_rows
