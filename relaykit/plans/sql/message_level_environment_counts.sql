-- Messages per level and environment: routed log calls (an ok config row with a smaller seq exists),
-- environment from the call's own tags when it has the key, else the latest earlier global update.
WITH cfg AS (
    SELECT DISTINCT ON (source_id, seq) source_id, seq,
           coalesce(dsn, env_dsn) AS dsn_used, traces_sample_rate AS rate, sampler
    FROM config_log
), ok AS (
    SELECT source_id, seq FROM cfg
    WHERE dsn_used IS NOT NULL
      AND (dsn_used = 'fake'
           OR regexp_matches(dsn_used, '[A-Za-z0-9_]+://[A-Za-z0-9_]+@[A-Za-z0-9_.]+(:[0-9]+)?/[A-Za-z0-9_]+'))
      AND NOT (rate IS NOT NULL AND sampler IS NOT NULL)
      AND NOT (rate IS NOT NULL AND (isnan(rate) OR rate < 0 OR rate > 1))
), lg AS (
    SELECT DISTINCT ON (source_id, seq) * FROM logs
), routed AS (
    SELECT l.* FROM lg l
    WHERE EXISTS (SELECT 1 FROM ok WHERE ok.source_id = l.source_id AND ok.seq < l.seq)
), tu AS (
    SELECT DISTINCT ON (source_id, seq) * FROM tag_updates
), g AS (
    SELECT r.source_id, r.seq, arg_max(tu.value, tu.seq) AS genv
    FROM routed r JOIN tu ON tu.source_id = r.source_id AND tu.seq < r.seq AND tu.key = 'environment'
    GROUP BY r.source_id, r.seq
)
SELECT level, environment, count(*) AS messages
FROM (
    SELECT CASE WHEN r.level_text IS NOT NULL THEN r.level_text
                WHEN r.log_level = 'Warn' THEN 'warning'
                WHEN r.log_level IS NULL THEN 'info'
                ELSE lower(r.log_level) END AS level,
           CASE WHEN r.tags IS NOT NULL AND map_contains(r.tags, 'environment')
                THEN coalesce(r.tags['environment'], '(none)')
                ELSE coalesce(g.genv, '(none)') END AS environment
    FROM routed r LEFT JOIN g ON g.source_id = r.source_id AND g.seq = r.seq
) x
GROUP BY level, environment
