WITH
-- Raw rows, plus the number in every value and grade column as n_<column>, and the event time.
cast_rows AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(COLUMNS('^.*(value|grade).*$'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(TRY_CAST(trim(COLUMNS('^.*(value|grade).*$')) AS DOUBLE))
            THEN TRY_CAST(trim(COLUMNS('^.*(value|grade).*$')) AS DOUBLE) END AS "n_\0",
        CASE WHEN regexp_full_match(datatime, ' *\d{4}-\d\d?-\d\d? \d\d?:\d\d? *')
                AND NOT starts_with(trim(datatime), '0000')
            THEN try_strptime(trim(datatime), '%Y-%m-%d %H:%M') END AS event_time
    FROM measurements
),
parsed AS (
    SELECT
        *,
        n_so2value AS so2, n_covalue AS co, n_o3value AS o3, n_no2value AS no2,
        n_pm10value AS pm10, n_pm25value AS pm25, n_khaivalue AS khai,
        date_trunc('hour', event_time) AS event_hour
    FROM cast_rows
),
latest_snapshot AS (
    FROM parsed WHERE collected_at = (SELECT max(collected_at) FROM measurements)
),
last_day AS (
    FROM parsed WHERE collected_at >= (SELECT max(collected_at) FROM measurements) - INTERVAL 24 HOUR
),
last_week AS (
    FROM parsed WHERE collected_at >= (SELECT max(collected_at) FROM measurements) - INTERVAL 7 DAY
),
station_rows AS (
    FROM parsed WHERE sidoname IS NOT NULL AND stationname IS NOT NULL
),
pollutants(pollutant, slot) AS (
    VALUES ('so2', 1), ('co', 2), ('o3', 3), ('no2', 4), ('pm10', 5), ('pm25', 6)
),
-- Means pass through a decimal before rounding, so that an exact tie rounds away from zero.
day_ranking AS (
    SELECT sidoname, round(avg(pm25)::DECIMAL(38, 10), 2)::DOUBLE AS avg_pm25, count(*) AS n
    FROM last_day WHERE pm25value IS NOT NULL GROUP BY ALL
),
week_trend AS (
    SELECT
        event_hour AS hour,
        round(avg(pm10)::DECIMAL(38, 10), 2) AS avg_pm10,
        round(avg(pm25)::DECIMAL(38, 10), 2) AS avg_pm25
    FROM last_week WHERE event_hour IS NOT NULL GROUP BY ALL
),
week_correlation AS (
    SELECT
        x, y, x_slot, y_slot,
        CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS r,
        count(a) AS n
    FROM (
        SELECT
            px.pollutant AS x, py.pollutant AS y, px.slot AS x_slot, py.slot AS y_slot,
            CASE WHEN six[py.slot] IS NOT NULL THEN six[px.slot] END AS a,
            CASE WHEN six[px.slot] IS NOT NULL THEN six[py.slot] END AS b
        FROM pollutants px, pollutants py,
            (SELECT [so2, co, o3, no2, pm10, pm25] AS six FROM last_week UNION ALL SELECT NULL)
    )
    GROUP BY x, y, x_slot, y_slot
),
-- Each station's latest-collected dust value per event hour.
hourly_dust AS (
    SELECT sidoname, stationname, pollutant, event_hour AS hour, value
    FROM (
        UNPIVOT (SELECT sidoname, stationname, event_hour, collected_at, pm10, pm25 FROM station_rows)
        ON pm10, pm25 INTO NAME pollutant VALUE value
    )
    WHERE event_hour IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sidoname, stationname, pollutant, event_hour ORDER BY collected_at DESC, value DESC
    ) = 1
),
hourly_pm25 AS (
    SELECT sidoname, stationname, hour, value AS pm25 FROM hourly_dust WHERE pollutant = 'pm25'
),
timely_rows AS (
    FROM parsed
    WHERE event_time BETWEEN collected_at - INTERVAL 24 HOUR AND collected_at + INTERVAL 24 HOUR
),
-- DuckDB has no XML parser. Here a payload is well-formed if it ends by closing its first element.
responses AS (
    SELECT
        *,
        coalesce(
            nullif(regexp_extract(payload, '<(\w+)', 1), '') = regexp_extract(payload, '</(\w+)>\s*$', 1),
            false
        ) AS well_formed,
        nullif(regexp_extract(payload, '<resultCode>\s*([^<]*?)\s*</resultCode>', 1), '') AS code,
        well_formed AND code = '00' AS usable,
        regexp_extract_all(payload, '(?s)<item>(.*?)</item>', 1) AS items
    FROM feed_responses
),
item_children AS (
    SELECT
        response_id, collected_at, usable,
        map(
            regexp_extract_all(item, '<(\w+)\s*/?>', 1),
            [
                nullif(replace(replace(replace(replace(replace(trim(text, E' \t\r\n'),
                    '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', chr(39)), '&amp;', '&'), '')
                FOR text IN regexp_extract_all(item, '<\w+\s*/?>([^<]*)', 1)
            ]
        ) AS children
    FROM (SELECT response_id, collected_at, usable, unnest(items) AS item FROM responses)
),
feed_items AS (
    SELECT
        response_id,
        children['stationName'] AS stationname,
        children['sidoName'] AS sidoname,
        children['mangName'] AS mangname,
        children['dataTime'] AS datatime,
        children['so2Value'] AS so2value,
        children['coValue'] AS covalue,
        children['o3Value'] AS o3value,
        children['no2Value'] AS no2value,
        children['pm10Value'] AS pm10value,
        children['pm25Value'] AS pm25value,
        children['pm10Value24'] AS pm10value24,
        children['pm25Value24'] AS pm25value24,
        children['khaiValue'] AS khaivalue,
        children['khaiGrade'] AS khaigrade,
        children['so2Grade'] AS so2grade,
        children['coGrade'] AS cograde,
        children['o3Grade'] AS o3grade,
        children['no2Grade'] AS no2grade,
        children['pm10Grade'] AS pm10grade,
        children['pm25Grade'] AS pm25grade,
        children['pm10Grade1h'] AS pm10grade1h,
        children['pm25Grade1h'] AS pm25grade1h,
        children['so2Flag'] AS so2flag,
        children['coFlag'] AS coflag,
        children['o3Flag'] AS o3flag,
        children['no2Flag'] AS no2flag,
        children['pm10Flag'] AS pm10flag,
        children['pm25Flag'] AS pm25flag,
        collected_at,
        usable
    FROM item_children
),
-- Staged files are cut at every line break, so quoted fields must not contain one.
staged_lines AS (
    SELECT folder_date, file_path, generate_subscripts(lines, 1) AS line_number, unnest(lines) AS line
    FROM (
        SELECT
            TRY_CAST(file_path[:10] AS DATE) AS folder_date,
            file_path,
            [l FOR l IN regexp_split_to_array(ltrim(file_text, chr(65279)), '[\r\n]+') IF trim(l, ' ') != ''] AS lines
        FROM staged_files
        WHERE regexp_full_match(file_path, '\d{4}-\d\d-\d\d/[^/]*\.csv') AND folder_date IS NOT NULL
    )
),
staged_fields AS (
    SELECT
        * EXCLUDE (line),
        [
            CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)
        ] AS fields
    FROM staged_lines
),
staged_records AS (
    SELECT r.folder_date, file_path, [lower(name) FOR name IN h.fields] AS header, r.fields
    FROM staged_fields r JOIN staged_fields h USING (file_path)
    WHERE h.line_number = 1 AND r.line_number > 1 AND len(r.fields) <= len(h.fields)
),
staged_rows AS (
    SELECT
        folder_date,
        nullif(fields[list_position(header, 'stationname')], '') AS stationname,
        nullif(fields[list_position(header, 'sidoname')], '') AS sidoname,
        nullif(fields[list_position(header, 'mangname')], '') AS mangname,
        nullif(fields[list_position(header, 'datatime')], '') AS datatime,
        nullif(fields[list_position(header, 'so2value')], '') AS so2value,
        nullif(fields[list_position(header, 'covalue')], '') AS covalue,
        nullif(fields[list_position(header, 'o3value')], '') AS o3value,
        nullif(fields[list_position(header, 'no2value')], '') AS no2value,
        nullif(fields[list_position(header, 'pm10value')], '') AS pm10value,
        nullif(fields[list_position(header, 'pm25value')], '') AS pm25value,
        nullif(fields[list_position(header, 'pm10value24')], '') AS pm10value24,
        nullif(fields[list_position(header, 'pm25value24')], '') AS pm25value24,
        nullif(fields[list_position(header, 'khaivalue')], '') AS khaivalue,
        nullif(fields[list_position(header, 'khaigrade')], '') AS khaigrade,
        nullif(fields[list_position(header, 'so2grade')], '') AS so2grade,
        nullif(fields[list_position(header, 'cograde')], '') AS cograde,
        nullif(fields[list_position(header, 'o3grade')], '') AS o3grade,
        nullif(fields[list_position(header, 'no2grade')], '') AS no2grade,
        nullif(fields[list_position(header, 'pm10grade')], '') AS pm10grade,
        nullif(fields[list_position(header, 'pm25grade')], '') AS pm25grade,
        nullif(fields[list_position(header, 'pm10grade1h')], '') AS pm10grade1h,
        nullif(fields[list_position(header, 'pm25grade1h')], '') AS pm25grade1h,
        nullif(fields[list_position(header, 'so2flag')], '') AS so2flag,
        nullif(fields[list_position(header, 'coflag')], '') AS coflag,
        nullif(fields[list_position(header, 'o3flag')], '') AS o3flag,
        nullif(fields[list_position(header, 'no2flag')], '') AS no2flag,
        nullif(fields[list_position(header, 'pm10flag')], '') AS pm10flag,
        nullif(fields[list_position(header, 'pm25flag')], '') AS pm25flag,
        try_strptime(fields[list_position(header, 'collected_at')], '%Y-%m-%d %H:%M:%S') AS collected_at
    FROM staged_records
)
