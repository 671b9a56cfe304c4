FROM manual_rows
ORDER BY sidoname NULLS LAST, stationname NULLS LAST, COLUMNS(*) NULLS LAST
LIMIT 5
