SELECT response_id, stationname, datatime, pm10value, pm25value, sidoname, collected_at
FROM feed_items
WHERE usable
