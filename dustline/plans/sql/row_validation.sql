SELECT sidoname, stationname, datatime, collected_at, concat_ws(',',
    CASE WHEN coalesce(trim(sidoname, ' '), '') IN ('', '-') OR coalesce(trim(stationname, ' '), '') IN ('', '-')
        THEN 'no_station' END,
    CASE WHEN trim(datatime, ' ') NOT IN ('', '-') AND event_time IS NULL THEN 'bad_time' END,
    CASE WHEN event_time > collected_at + INTERVAL 1 HOUR THEN 'future_time' END,
    CASE WHEN trim(so2value, ' ') NOT IN ('', '-') AND coalesce(so2, -1) < 0
        OR trim(covalue, ' ') NOT IN ('', '-') AND coalesce(co, -1) < 0
        OR trim(o3value, ' ') NOT IN ('', '-') AND coalesce(o3, -1) < 0
        OR trim(no2value, ' ') NOT IN ('', '-') AND coalesce(no2, -1) < 0
        OR trim(pm10value, ' ') NOT IN ('', '-') AND coalesce(pm10, -1) < 0
        OR trim(pm25value, ' ') NOT IN ('', '-') AND coalesce(pm25, -1) < 0
        THEN 'bad_value' END,
    CASE WHEN trim(khaigrade, ' ') NOT IN ('', '-') AND coalesce(n_khaigrade, 0) NOT IN (1, 2, 3, 4)
        THEN 'bad_grade' END
) AS reasons
FROM parsed
WHERE reasons != ''
