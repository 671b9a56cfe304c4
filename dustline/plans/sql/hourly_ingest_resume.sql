SELECT
    collected_at,
    sidoname,
    count(*) AS n,
    sum(CASE WHEN regexp_full_match(pm25value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(TRY_CAST(trim(pm25value) AS DOUBLE))
        THEN TRY_CAST(trim(pm25value) AS DOUBLE) END) AS pm25_sum
FROM feed_items
WHERE usable AND response_id IN (SELECT min(response_id) FROM feed_responses GROUP BY collected_at, payload)
GROUP BY collected_at, sidoname
