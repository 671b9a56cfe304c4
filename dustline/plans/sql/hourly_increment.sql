WITH loaded AS (
    SELECT
        collected_at,
        count(*) AS n,
        sum(CASE WHEN regexp_full_match(pm25value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(TRY_CAST(trim(pm25value) AS DOUBLE))
            THEN TRY_CAST(trim(pm25value) AS DOUBLE) END) AS pm25_sum
    FROM feed_items WHERE usable GROUP BY collected_at
),
taken AS (
    SELECT
        collected_at,
        greatest(1, 3 - date_diff('hour', collected_at, max(collected_at) OVER ()))::INTEGER AS run,
        count(*) AS responses,
        count(*) FILTER (usable IS NOT TRUE) AS unusable
    FROM responses GROUP BY collected_at
)
SELECT
    taken.*,
    coalesce(n, 0) AS rows_loaded,
    pm25_sum,
    (sum(coalesce(n, 0)) OVER (ORDER BY run))::BIGINT AS table_rows
FROM taken LEFT JOIN loaded USING (collected_at)
