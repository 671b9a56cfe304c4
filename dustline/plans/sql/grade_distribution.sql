WITH counts AS (
    SELECT
        sidoname,
        CASE WHEN n_khaigrade = floor(n_khaigrade) THEN TRY_CAST(n_khaigrade AS INTEGER) END AS grade,
        count(*) AS n
    FROM latest_snapshot GROUP BY ALL
),
-- The official names of the composite grades.
labels(grade, label) AS (VALUES (1, '좋음'), (2, '보통'), (3, '나쁨'), (4, '매우나쁨'))
SELECT sidoname, grade AS khaigrade, coalesce(label, '미측정') AS grade_label, n
FROM counts LEFT JOIN labels USING (grade)
ORDER BY sidoname NULLS FIRST, grade NULLS FIRST
