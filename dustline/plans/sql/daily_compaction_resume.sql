WITH folders AS (
    SELECT TRY_CAST(file_path[:10] AS DATE) AS folder_date, count(*) AS csv_files
    FROM staged_files
    WHERE regexp_full_match(file_path, '\d{4}-\d\d-\d\d/[^/]*\.csv') AND folder_date IS NOT NULL
    GROUP BY 1
),
totals AS (
    SELECT
        folder_date,
        count(*) AS n,
        sum(CASE WHEN regexp_full_match(pm10value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(TRY_CAST(trim(pm10value) AS DOUBLE))
            THEN TRY_CAST(trim(pm10value) AS DOUBLE) END) AS pm10_sum
    FROM staged_rows GROUP BY folder_date
)
SELECT folder_date, csv_files, coalesce(n, 0) AS archive_rows, coalesce(n, 0) AS table_rows, pm10_sum
FROM folders LEFT JOIN totals USING (folder_date)
