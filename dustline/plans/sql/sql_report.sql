SELECT 'latest_rows' AS report, least(count(*), 20) AS row_count FROM measurements
UNION ALL
SELECT 'latest_region_means', count(*) FROM (SELECT DISTINCT sidoname FROM latest_snapshot)
UNION ALL
SELECT 'region_trend', count(DISTINCT collected_at) FROM measurements WHERE sidoname = '서울'
UNION ALL
SELECT 'recent_region_profile', least(count(DISTINCT collected_at), 24) FROM measurements WHERE sidoname = '서울'
UNION ALL
SELECT 'peak_stations', least(count(*), 10) FROM (SELECT DISTINCT sidoname, stationname FROM measurements)
UNION ALL
SELECT 'grade_distribution', count(*) FROM (
    SELECT DISTINCT sidoname, CASE WHEN n_khaigrade = floor(n_khaigrade) THEN TRY_CAST(n_khaigrade AS INTEGER) END
    FROM latest_snapshot
)
