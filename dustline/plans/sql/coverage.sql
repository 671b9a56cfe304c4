SELECT
    min(collected_at)::DATE AS first_date,
    max(collected_at)::DATE AS last_date,
    count(*) AS row_count,
    count(DISTINCT collected_at) AS collections,
    count(DISTINCT sidoname) AS regions,
    count(DISTINCT (sidoname, stationname)) FILTER (sidoname IS NOT NULL AND stationname IS NOT NULL) AS stations
FROM measurements
