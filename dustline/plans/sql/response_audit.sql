SELECT
    response_id,
    collected_at,
    CASE WHEN well_formed THEN code END AS result_code,
    CASE WHEN well_formed THEN len(items) END AS item_count,
    CASE WHEN well_formed
        THEN TRY_CAST(regexp_extract(payload, '<totalCount>\s*([+-]?\d+)\s*</', 1) AS BIGINT) END AS total_count,
    CASE
        WHEN payload IS NULL OR regexp_full_match(payload, '\s*') THEN 'no_payload'
        WHEN NOT well_formed THEN 'malformed'
        WHEN code = '22' THEN 'quota_exceeded'
        WHEN code = '30' THEN 'unregistered_key'
        WHEN code IS DISTINCT FROM '00' THEN 'failed'
        WHEN item_count < total_count THEN 'truncated'
        WHEN item_count = 0 THEN 'empty'
        ELSE 'ok'
    END AS status
FROM responses
