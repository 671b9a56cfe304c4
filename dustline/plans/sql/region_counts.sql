SELECT sidoname, count(*) AS n
FROM manual_rows WHERE sidoname IS NOT NULL GROUP BY ALL ORDER BY n DESC, sidoname
