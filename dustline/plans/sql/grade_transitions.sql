WITH grades AS (
    SELECT sidoname, stationname, event_hour, first(n_khaigrade ORDER BY collected_at DESC, n_khaigrade DESC) AS grade
    FROM station_rows WHERE event_hour IS NOT NULL AND n_khaigrade IN (1, 2, 3, 4) GROUP BY ALL
)
SELECT *, n / sum(n) OVER (PARTITION BY sidoname, from_grade) AS share
FROM (
    SELECT a.sidoname, a.grade::INTEGER AS from_grade, b.grade::INTEGER AS to_grade, count(*) AS n
    FROM grades a JOIN grades b
        ON a.sidoname = b.sidoname AND a.stationname = b.stationname AND b.event_hour = a.event_hour + INTERVAL 1 HOUR
    GROUP BY ALL
)
