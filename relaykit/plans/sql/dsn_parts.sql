-- Each distinct destination text with its validity, parts and the number of sources using it.
WITH v AS (
    SELECT dsn AS value, source_id FROM config_log WHERE dsn IS NOT NULL
    UNION ALL
    SELECT env_dsn, source_id FROM config_log WHERE env_dsn IS NOT NULL
), d AS (
    SELECT value, count(DISTINCT source_id) AS sources,
           value = 'fake' AS fake,
           regexp_matches(value, '[A-Za-z0-9_]+://[A-Za-z0-9_]+@[A-Za-z0-9_.]+(:[0-9]+)?/[A-Za-z0-9_]+') AS m,
           regexp_extract(value,
               '([A-Za-z0-9_]+)://([A-Za-z0-9_]+)@([A-Za-z0-9_.]+(:[0-9]+)?)/([A-Za-z0-9_]+)',
               ['p', 'k', 'h', 'port', 'j']) AS g
    FROM v GROUP BY value
)
SELECT value AS dsn, fake OR m AS valid,
       CASE WHEN fake THEN '' WHEN m THEN g.p || '://' || g.h END AS upstream,
       CASE WHEN fake THEN '' WHEN m THEN g.j END AS project_id,
       CASE WHEN fake THEN '' WHEN m THEN g.k END AS public_key,
       sources
FROM d
