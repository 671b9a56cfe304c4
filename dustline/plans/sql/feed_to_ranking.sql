WITH staged AS (
    FROM feed_items WHERE usable
    QUALIFY collected_at = max(collected_at) OVER (PARTITION BY date_trunc('hour', collected_at))
),
recent AS (
    SELECT
        sidoname,
        CASE WHEN regexp_full_match(pm25value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(TRY_CAST(trim(pm25value) AS DOUBLE))
            THEN TRY_CAST(trim(pm25value) AS DOUBLE) END AS pm25
    FROM staged
    WHERE pm25value IS NOT NULL AND collected_at >= (SELECT max(collected_at) FROM staged) - INTERVAL 24 HOUR
)
SELECT sidoname, round(avg(pm25)::DECIMAL(38, 10), 2)::DOUBLE AS avg_pm25, count(*) AS n
FROM recent
GROUP BY sidoname
ORDER BY avg_pm25 DESC NULLS LAST, sidoname
