SELECT
    nullif(COLUMNS(* EXCLUDE (collected_at)), ''),
    collected_at,
    collected_at::DATE AS collected_date,
    hour(collected_at)::INTEGER AS collected_hour
FROM measurements
QUALIFY collected_at = max(collected_at) OVER (PARTITION BY date_trunc('hour', collected_at))
