FROM measurements
ORDER BY collected_at DESC, sidoname NULLS LAST, stationname NULLS LAST, COLUMNS(*) NULLS LAST
LIMIT 20
