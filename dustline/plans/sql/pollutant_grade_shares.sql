SELECT *, (bad + very_bad) / nullif(good + moderate + bad + very_bad, 0) AS bad_share
FROM (
    SELECT
        collected_at::DATE AS collected_date, sidoname, measure,
        count(*) FILTER (grade = 1) AS good, count(*) FILTER (grade = 2) AS moderate,
        count(*) FILTER (grade = 3) AS bad, count(*) FILTER (grade = 4) AS very_bad,
        count(*) FILTER (grade IS NULL OR grade NOT IN (1, 2, 3, 4)) AS not_measured
    FROM (
        SELECT
            collected_at, sidoname,
            unnest(['khai', 'so2', 'co', 'o3', 'no2', 'pm10', 'pm25']) AS measure,
            unnest([n_khaigrade, n_so2grade, n_cograde, n_o3grade, n_no2grade, n_pm10grade, n_pm25grade]) AS grade
        FROM parsed
    )
    GROUP BY ALL
)
