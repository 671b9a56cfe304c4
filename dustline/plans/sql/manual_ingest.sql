SELECT stationname, datatime, pm10value, pm25value, sidoname FROM feed_items WHERE usable
