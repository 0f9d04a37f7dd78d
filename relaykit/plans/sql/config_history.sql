-- Each valid configuration with the seq range [valid_from, valid_to) in which it is in force.
WITH st AS (
    SELECT *,
           CASE WHEN dsn_used IS NULL THEN 'no_dsn'
                WHEN NOT (dsn_used = 'fake' OR regexp_matches(dsn_used, '[A-Za-z0-9_]+://[A-Za-z0-9_]+@[A-Za-z0-9_.]+(:[0-9]+)?/[A-Za-z0-9_]+')) THEN 'bad_dsn'
                WHEN traces_sample_rate IS NOT NULL AND sampler IS NOT NULL THEN 'sampler_conflict'
                WHEN traces_sample_rate IS NOT NULL AND (isnan(traces_sample_rate)
                     OR traces_sample_rate < 0 OR traces_sample_rate > 1) THEN 'bad_rate'
                ELSE 'ok' END AS status,
           regexp_extract(dsn_used, '([A-Za-z0-9_]+)://([A-Za-z0-9_]+)@([A-Za-z0-9_.]+(:[0-9]+)?)/([A-Za-z0-9_]+)', ['p', 'k', 'h', 'port', 'j']) AS g
    FROM (SELECT DISTINCT ON (source_id, seq) source_id, seq, coalesce(dsn, env_dsn) AS dsn_used,
                 release, server_name, traces_sample_rate, sampler
          FROM config_log) c
), okp AS (
    SELECT source_id, seq, dsn_used, release, server_name, traces_sample_rate, sampler,
           CASE WHEN dsn_used = 'fake' THEN '' ELSE g.p || '://' || g.h END AS upstream,
           CASE WHEN dsn_used = 'fake' THEN '' ELSE g.j END AS project_id,
           CASE WHEN dsn_used = 'fake' THEN '' ELSE g.k END AS public_key
    FROM st WHERE status = 'ok'
)
SELECT source_id, seq AS valid_from, lead(seq) OVER (PARTITION BY source_id ORDER BY seq) AS valid_to,
       upstream, project_id, public_key, release, server_name, traces_sample_rate, sampler
FROM okp
