WITH means AS (
    SELECT sidoname, event_hour AS hour, round(avg(pm10)::DECIMAL(38, 10), 2) AS mean
    FROM parsed WHERE sidoname IS NOT NULL AND event_hour IS NOT NULL AND pm10 IS NOT NULL GROUP BY ALL
),
spikes AS (
    SELECT *, min(mean) OVER (
        PARTITION BY sidoname ORDER BY hour RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
    ) AS low
    FROM means QUALIFY low > 0 AND mean >= 3 * low
)
SELECT
    sidoname, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS hours,
    max(mean)::DOUBLE AS peak_pm10, first(hour ORDER BY mean DESC, hour) AS peak_hour
FROM (SELECT *, hour - to_hours(row_number() OVER (PARTITION BY sidoname ORDER BY hour)) AS run FROM spikes)
GROUP BY sidoname, run
