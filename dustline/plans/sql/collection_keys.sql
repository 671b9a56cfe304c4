SELECT
    collected_at,
    strftime(collected_at, '%Y-%m-%d %H:%M:%S') AS second_key,
    strftime(collected_at, '%Y-%m-%d_%H') AS hour_key,
    strftime(collected_at, '%Y-%m-%d') AS day_key,
    count(*) AS n
FROM measurements
GROUP BY collected_at
