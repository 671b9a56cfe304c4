FROM measurements
UNION ALL BY NAME
SELECT *, TIMESTAMP '2025-04-02 18:30:00' AS collected_at FROM manual_rows
