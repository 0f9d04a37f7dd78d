-- Messages that differ only in their numbers, as one pattern each.
WITH l AS (SELECT DISTINCT ON (source_id, seq) * FROM logs)
SELECT regexp_replace(message, '[0-9]+', '#', 'g') AS pattern, count(*) AS messages,
       count(DISTINCT source_id) AS sources,
       list_sort(list(DISTINCT CASE WHEN level_text IS NOT NULL THEN level_text
                WHEN log_level = 'Warn' THEN 'warning'
                WHEN log_level IS NULL THEN 'info'
                ELSE lower(log_level) END)) AS levels,
       timezone('UTC', min(ts)) AS first_seen, timezone('UTC', max(ts)) AS last_seen
FROM l WHERE message IS NOT NULL GROUP BY pattern
