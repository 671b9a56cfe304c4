WITH day_files AS (
    SELECT TRY_CAST(file_path[:10] AS DATE) AS folder_date, file_path[12:] AS name, landed_at
    FROM staged_files
    WHERE regexp_full_match(file_path, '\d{4}-\d\d-\d\d/[^/]+') AND folder_date IS NOT NULL
),
days AS (
    SELECT
        folder_date,
        count(*) FILTER (name LIKE '%.csv') AS csv_files,
        count(*) FILTER (name NOT LIKE '%.csv') AS other_files,
        (count(DISTINCT name[17:18]) FILTER (
            name LIKE '%.csv' AND starts_with(name, 'data_' || folder_date || '_')
            AND regexp_full_match(name[17:18], '[01]\d|2[0-3]')
        ))::INTEGER AS hours,
        count(*) FILTER (name LIKE '%.csv' AND landed_at > folder_date + INTERVAL 25 HOUR) AS late_files
    FROM (
        SELECT unnest(generate_series(min(folder_date), max(folder_date), INTERVAL 1 DAY))::DATE AS folder_date
        FROM day_files
    )
    LEFT JOIN day_files USING (folder_date)
    GROUP BY folder_date
)
SELECT
    *,
    CASE
        WHEN csv_files + other_files = 0 THEN 'missing'
        WHEN csv_files = 0 THEN 'no_csv'
        WHEN hours < 24 THEN 'partial'
        ELSE 'complete'
    END AS status,
    csv_files > 0 AS can_compact
FROM days
