WITH copies AS (
    SELECT
        collected_at, sidoname, stationname, datatime,
        [
            CASE WHEN regexp_full_match(v, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                    AND isfinite(TRY_CAST(trim(v) AS DOUBLE))
                THEN TRY_CAST(trim(v) AS DOUBLE) END
            FOR v IN [so2value, covalue, o3value, no2value, pm10value, pm25value]
        ] AS numbers,
        count(*) FILTER (is_hourly) AS hourly,
        count(*) FILTER (NOT is_hourly) AS daily
    FROM (SELECT *, true AS is_hourly FROM measurements UNION ALL SELECT *, false FROM daily_measurements)
    GROUP BY 1, 2, 3, 4, 5
)
SELECT
    collected_at,
    sum(hourly)::BIGINT AS hourly_rows,
    sum(daily)::BIGINT AS daily_rows,
    sum(least(hourly, daily))::BIGINT AS matched,
    sum(greatest(hourly - daily, 0))::BIGINT AS only_hourly,
    sum(greatest(daily - hourly, 0))::BIGINT AS only_daily
FROM copies
GROUP BY collected_at
