-- The last value written per (source, key), its seq and the number of distinct updates.
WITH u AS (SELECT DISTINCT ON (source_id, seq) * FROM tag_updates)
SELECT source_id, key, arg_max(value, seq) AS value, max(seq) AS seq, count(*) AS updates
FROM u GROUP BY source_id, key
