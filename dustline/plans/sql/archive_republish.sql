SELECT *, collected_at::DATE AS collected_date
FROM (
    FROM measurements WHERE collected_at::DATE NOT IN (SELECT collected_at::DATE FROM daily_measurements)
    UNION ALL
    FROM daily_measurements
)
