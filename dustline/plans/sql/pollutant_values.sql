SELECT so2, co, o3, no2, pm10, pm25 FROM last_week
