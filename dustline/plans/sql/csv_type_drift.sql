WITH headers AS (
    SELECT folder_date, file_path, column_name, list_position(fields, column_name) AS place
    FROM (SELECT *, unnest(list_distinct(fields)) AS column_name FROM staged_fields WHERE line_number = 1)
),
cells AS (
    SELECT h.folder_date, file_path, column_name, nullif(trim(r.fields[place], ' '), '') AS text
    FROM headers h LEFT JOIN staged_records r USING (file_path)
),
kinds AS (
    SELECT folder_date, column_name, CASE
        WHEN count(text) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(text, '[+-]?\d+')) THEN 'integer'
        WHEN bool_and(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(TRY_CAST(text AS DOUBLE))) THEN 'decimal'
        ELSE 'text' END AS kind
    FROM cells GROUP BY folder_date, file_path, column_name
)
SELECT
    folder_date,
    column_name,
    count(*) FILTER (kind = 'empty') AS empty_files,
    count(*) FILTER (kind = 'integer') AS integer_files,
    count(*) FILTER (kind = 'decimal') AS decimal_files,
    count(*) FILTER (kind = 'text') AS text_files,
    count(DISTINCT nullif(kind, 'empty')) > 1 AS conflict
FROM kinds
GROUP BY folder_date, column_name
