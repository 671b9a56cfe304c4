WITH cells AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(TRY_CAST(trim(text) AS DOUBLE))
            THEN TRY_CAST(trim(text) AS DOUBLE) END AS number
    FROM (SELECT * EXCLUDE (collected_at), true AS is_row FROM measurements UNION ALL BY NAME SELECT false AS is_row)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (is_row))))
)
SELECT
    column_name,
    count(*) FILTER (is_row AND text IS NULL) AS null_rows,
    count(*) FILTER (trim(text, ' ') = '') AS blank_rows,
    count(*) FILTER (trim(text, ' ') = '-') AS dash_rows,
    count(number) AS number_rows,
    count(*) FILTER (trim(text, ' ') NOT IN ('', '-') AND number IS NULL) AS other_rows,
    count(DISTINCT text) AS distinct_texts,
    max(length(text))::INTEGER AS max_length,
    min(number) AS min_number,
    max(number) AS max_number
FROM cells
GROUP BY column_name
