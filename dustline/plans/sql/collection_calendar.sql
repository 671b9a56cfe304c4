WITH hours AS (
    SELECT
        date_trunc('hour', collected_at) AS hour,
        count(DISTINCT collected_at) AS polls, count(*) AS loaded, count(DISTINCT m) AS different
    FROM measurements m GROUP BY 1
)
SELECT
    hour,
    coalesce(polls, 0) AS collections,
    coalesce(loaded, 0) AS row_count,
    coalesce(loaded - different, 0) AS repeated_rows,
    CASE WHEN polls IS NULL THEN 'missed' WHEN polls = 1 THEN 'single' ELSE 'rerun' END AS status
FROM (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM hours)
LEFT JOIN hours USING (hour)
