WITH incoming AS (
    SELECT
        sidoname,
        stationname,
        CASE WHEN regexp_full_match(datatime, ' *\d{4}-\d\d?-\d\d? \d\d?:\d\d? *')
                AND NOT starts_with(trim(datatime), '0000')
            THEN try_strptime(trim(datatime), '%Y-%m-%d %H:%M') END AS event_time,
        CASE WHEN regexp_full_match(COLUMNS('^(.*)value$'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(TRY_CAST(trim(COLUMNS('^(.*)value$')) AS DOUBLE))
            THEN TRY_CAST(trim(COLUMNS('^(.*)value$')) AS DOUBLE) END AS "\1",
        collected_at,
        true AS is_incoming
    FROM daily_measurements
    WHERE sidoname IS NOT NULL AND stationname IS NOT NULL
)
SELECT
    sidoname, stationname, event_time, so2, co, o3, no2, pm10, pm25, collected_at,
    CASE
        WHEN NOT is_incoming THEN 'kept'
        WHEN bool_and(is_incoming) OVER (PARTITION BY sidoname, stationname, event_time) THEN 'inserted'
        ELSE 'updated'
    END AS outcome
FROM (SELECT *, false AS is_incoming FROM station_rows UNION ALL BY NAME FROM incoming)
WHERE event_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sidoname, stationname, event_time
    ORDER BY collected_at DESC, is_incoming, so2 DESC NULLS LAST, co DESC NULLS LAST, o3 DESC NULLS LAST,
        no2 DESC NULLS LAST, pm10 DESC NULLS LAST, pm25 DESC NULLS LAST
) = 1
