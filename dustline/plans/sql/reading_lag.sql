SELECT *, n / sum(n) OVER (PARTITION BY sidoname) AS share
FROM (
    SELECT
        sidoname,
        floor((epoch_us(collected_at) - epoch_us(event_time)) / 3600e6)::BIGINT AS lag_hours,
        count(*) AS n
    FROM parsed GROUP BY ALL
)
