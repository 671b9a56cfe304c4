WITH last_day AS (SELECT max(collected_at)::DATE FROM measurements)
SELECT DISTINCT * FROM measurements WHERE collected_at < (FROM last_day)
UNION ALL
FROM measurements WHERE collected_at >= (FROM last_day)
