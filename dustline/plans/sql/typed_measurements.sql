SELECT
    nullif(nullif(trim(stationname, ' '), ''), '-') AS stationname,
    nullif(nullif(trim(sidoname, ' '), ''), '-') AS sidoname,
    nullif(nullif(trim(mangname, ' '), ''), '-') AS mangname,
    event_time AS datatime,
    n_so2value AS so2value,
    n_covalue AS covalue,
    n_o3value AS o3value,
    n_no2value AS no2value,
    n_pm10value AS pm10value,
    n_pm25value AS pm25value,
    n_pm10value24 AS pm10value24,
    n_pm25value24 AS pm25value24,
    n_khaivalue AS khaivalue,
    CASE WHEN n_khaigrade = floor(n_khaigrade) THEN TRY_CAST(n_khaigrade AS INTEGER) END AS khaigrade,
    CASE WHEN n_so2grade = floor(n_so2grade) THEN TRY_CAST(n_so2grade AS INTEGER) END AS so2grade,
    CASE WHEN n_cograde = floor(n_cograde) THEN TRY_CAST(n_cograde AS INTEGER) END AS cograde,
    CASE WHEN n_o3grade = floor(n_o3grade) THEN TRY_CAST(n_o3grade AS INTEGER) END AS o3grade,
    CASE WHEN n_no2grade = floor(n_no2grade) THEN TRY_CAST(n_no2grade AS INTEGER) END AS no2grade,
    CASE WHEN n_pm10grade = floor(n_pm10grade) THEN TRY_CAST(n_pm10grade AS INTEGER) END AS pm10grade,
    CASE WHEN n_pm25grade = floor(n_pm25grade) THEN TRY_CAST(n_pm25grade AS INTEGER) END AS pm25grade,
    CASE WHEN n_pm10grade1h = floor(n_pm10grade1h) THEN TRY_CAST(n_pm10grade1h AS INTEGER) END AS pm10grade1h,
    CASE WHEN n_pm25grade1h = floor(n_pm25grade1h) THEN TRY_CAST(n_pm25grade1h AS INTEGER) END AS pm25grade1h,
    nullif(nullif(trim(so2flag, ' '), ''), '-') AS so2flag,
    nullif(nullif(trim(coflag, ' '), ''), '-') AS coflag,
    nullif(nullif(trim(o3flag, ' '), ''), '-') AS o3flag,
    nullif(nullif(trim(no2flag, ' '), ''), '-') AS no2flag,
    nullif(nullif(trim(pm10flag, ' '), ''), '-') AS pm10flag,
    nullif(nullif(trim(pm25flag, ' '), ''), '-') AS pm25flag,
    collected_at
FROM parsed
