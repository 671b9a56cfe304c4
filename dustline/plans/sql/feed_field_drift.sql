SELECT
    tag,
    lower(tag) IN (SELECT column_name FROM (DESCRIBE measurements) WHERE column_name != 'collected_at') AS known,
    count(*) AS items_with,
    (SELECT count(*) FROM item_children WHERE usable) - count(*) AS items_without,
    count(*) - count(text) AS items_blank,
    min(collected_at) AS first_seen,
    max(collected_at) AS last_seen
FROM (
    SELECT collected_at, unnest(map_keys(children)) AS tag, unnest(map_values(children)) AS text
    FROM item_children WHERE usable
)
GROUP BY tag
