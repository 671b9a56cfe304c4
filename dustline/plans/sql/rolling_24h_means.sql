SELECT *, avg(value) OVER one_day AS mean_24h, (count(*) OVER one_day)::INTEGER AS hours
FROM hourly_dust
WINDOW one_day AS (
    PARTITION BY sidoname, stationname, pollutant ORDER BY hour
    RANGE BETWEEN INTERVAL 23 HOUR PRECEDING AND CURRENT ROW
)
