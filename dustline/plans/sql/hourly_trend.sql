SELECT hour, avg_pm10::DOUBLE AS avg_pm10, avg_pm25::DOUBLE AS avg_pm25 FROM week_trend ORDER BY hour
