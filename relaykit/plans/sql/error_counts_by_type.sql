-- Daily routed error events by type and module of the first exception.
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
), fr AS (
    SELECT DISTINCT ON (source_id, seq, exc_idx, frame_idx) * FROM frames
), cut AS (
    SELECT source_id, seq, exc_idx, max(frame_idx) AS b FROM fr WHERE is_boundary GROUP BY ALL
), kept AS (
    SELECT f.* FROM fr f LEFT JOIN cut c USING (source_id, seq, exc_idx)
    WHERE c.b IS NULL OR f.frame_idx < c.b
), inner_frame AS (
    SELECT DISTINCT ON (source_id, seq, exc_idx) source_id, seq, exc_idx, filename, function, lineno
    FROM kept ORDER BY source_id, seq, exc_idx, frame_idx
), ex AS (
    SELECT DISTINCT ON (source_id, seq, exc_idx) * FROM exceptions
), caps AS (
    SELECT source_id, seq, min(ts) AS ts, arg_min(type, exc_idx) AS first_type,
           arg_min(module, exc_idx) AS first_module
    FROM ex GROUP BY source_id, seq
)
SELECT CAST(timezone('UTC', c.ts) AS DATE) AS day, c.first_type AS type, c.first_module AS module,
       count(*) AS events, count(DISTINCT c.source_id) AS sources
FROM caps c ASOF JOIN okp o ON o.source_id = c.source_id AND o.seq < c.seq
GROUP BY ALL
