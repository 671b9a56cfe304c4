-- The six standing reports, in Spark SQL. Copy this file, adapt it and run it with
--     dustline report --script FILE --table TABLE --region REGION --output FOLDER
--
-- Each query is saved under the name in the heading above it. feed_number() and
-- feed_whole_number() give null for "-" and any other text that is no number. A mean is first
-- rounded to ten places, which removes the error of floating-point sums, so that an exact tie is
-- then rounded away from zero.

-- report: latest_rows
SELECT
    stationname, sidoname, mangname, datatime,
    so2value, covalue, o3value, no2value, pm10value, pm25value, pm10value24, pm25value24,
    khaivalue, khaigrade,
    so2grade, cograde, o3grade, no2grade, pm10grade, pm25grade, pm10grade1h, pm25grade1h,
    so2flag, coflag, o3flag, no2flag, pm10flag, pm25flag,
    collected_at
FROM IDENTIFIER(:table)
WHERE collected_at >= (
    SELECT min(collected_at)
    FROM (SELECT collected_at FROM IDENTIFIER(:table) ORDER BY collected_at DESC LIMIT 20)
)
ORDER BY
    collected_at DESC, sidoname NULLS LAST, stationname NULLS LAST,
    transform(
        array(
            mangname, datatime,
            so2value, covalue, o3value, no2value, pm10value, pm25value, pm10value24, pm25value24,
            khaivalue, khaigrade,
            so2grade, cograde, o3grade, no2grade, pm10grade, pm25grade, pm10grade1h, pm25grade1h,
            so2flag, coflag, o3flag, no2flag, pm10flag, pm25flag
        ),
        field -> (field IS NULL, field)
    )
LIMIT 20;

-- report: latest_region_means
SELECT
    sidoname,
    round(round(avg(feed_number(pm10value)), 10), 2) AS avg_pm10,
    round(round(avg(feed_number(pm25value)), 10), 2) AS avg_pm25,
    round(round(avg(feed_number(so2value)), 10), 4) AS avg_so2,
    round(round(avg(feed_number(no2value)), 10), 4) AS avg_no2,
    round(round(avg(feed_number(o3value)), 10), 4) AS avg_o3,
    round(round(avg(feed_number(covalue)), 10), 3) AS avg_co,
    round(round(avg(feed_number(khaivalue)), 10), 1) AS avg_khai,
    count(*) AS n
FROM IDENTIFIER(:table)
WHERE collected_at = (SELECT max(collected_at) FROM IDENTIFIER(:table))
GROUP BY sidoname
ORDER BY avg_pm25 DESC NULLS LAST, sidoname NULLS LAST;

-- report: region_trend
SELECT
    collected_at,
    round(round(avg(feed_number(pm25value)), 10), 2) AS avg_pm25,
    round(round(avg(feed_number(pm10value)), 10), 2) AS avg_pm10,
    round(round(avg(feed_number(khaivalue)), 10), 1) AS avg_khai
FROM IDENTIFIER(:table)
WHERE sidoname = :region
GROUP BY collected_at
ORDER BY collected_at;

-- report: peak_stations
SELECT
    sidoname,
    stationname,
    max(feed_number(pm25value)) AS max_pm25,
    max(feed_number(pm10value)) AS max_pm10,
    max(feed_number(no2value)) AS max_no2,
    max(feed_number(o3value)) AS max_o3
FROM IDENTIFIER(:table)
GROUP BY sidoname, stationname
ORDER BY max_pm25 DESC NULLS LAST, sidoname NULLS LAST, stationname NULLS LAST
LIMIT 10;

-- report: grade_distribution
WITH graded AS (
    SELECT sidoname, feed_whole_number(khaigrade) AS khaigrade
    FROM IDENTIFIER(:table)
    WHERE collected_at = (SELECT max(collected_at) FROM IDENTIFIER(:table))
)
SELECT
    sidoname,
    khaigrade,
    -- The official names of the grades: good, moderate, bad, very bad; and "not measured".
    decode(khaigrade, 1, '좋음', 2, '보통', 3, '나쁨', 4, '매우나쁨', '미측정') AS grade_label,
    count(*) AS n
FROM graded
GROUP BY sidoname, khaigrade
ORDER BY sidoname NULLS FIRST, khaigrade NULLS FIRST;

-- report: recent_region_profile
SELECT
    collected_at,
    round(round(avg(feed_number(pm25value)), 10), 2) AS avg_pm25,
    round(round(avg(feed_number(pm10value)), 10), 2) AS avg_pm10,
    round(round(avg(feed_number(no2value)), 10), 4) AS avg_no2,
    round(round(avg(feed_number(o3value)), 10), 4) AS avg_o3,
    round(round(avg(feed_number(so2value)), 10), 4) AS avg_so2,
    round(round(avg(feed_number(covalue)), 10), 3) AS avg_co,
    round(round(avg(feed_number(khaivalue)), 10), 1) AS avg_khai
FROM IDENTIFIER(:table)
WHERE sidoname = :region
GROUP BY collected_at
ORDER BY collected_at DESC
LIMIT 24;
