-- One-minute counts of log calls per source and level, by capture time (UTC).
WITH l AS (SELECT DISTINCT ON (source_id, seq) * FROM logs)
SELECT source_id, date_trunc('minute', timezone('UTC', ts)) AS minute, CASE WHEN level_text IS NOT NULL THEN level_text
                WHEN log_level = 'Warn' THEN 'warning'
                WHEN log_level IS NULL THEN 'info'
                ELSE lower(log_level) END AS level,
       count(*) AS messages
FROM l GROUP BY ALL
