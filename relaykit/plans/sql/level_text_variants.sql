-- Raw level spellings and the level each is sent with, with counts.
WITH l AS (SELECT DISTINCT ON (source_id, seq) * FROM logs)
SELECT log_level, level_text, CASE WHEN level_text IS NOT NULL THEN level_text
                WHEN log_level = 'Warn' THEN 'warning'
                WHEN log_level IS NULL THEN 'info'
                ELSE lower(log_level) END AS level, count(*) AS messages,
       CASE WHEN level_text IS NOT NULL THEN level_text
                WHEN log_level = 'Warn' THEN 'warning'
                WHEN log_level IS NULL THEN 'info'
                ELSE lower(log_level) END IN ('debug', 'info', 'warning', 'error', 'fatal') AS standard
FROM l GROUP BY ALL
