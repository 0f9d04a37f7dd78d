-- Events per exception type and hour, against the 24 hours before.
WITH x AS (SELECT DISTINCT ON (source_id, seq) * FROM exceptions ORDER BY source_id, seq, exc_idx),
h AS (SELECT type, date_trunc('hour', timezone('UTC', ts)) AS hour, count(*) AS events,
             count(DISTINCT source_id) AS sources
      FROM x GROUP BY ALL),
p AS (SELECT a.type, a.hour, a.events, a.sources, coalesce(sum(b.events), 0)::BIGINT AS previous_day
      FROM h a LEFT JOIN h b ON a.type = b.type AND b.hour < a.hour AND b.hour >= a.hour - INTERVAL 24 HOUR
      GROUP BY ALL)
SELECT type, hour, events, sources, previous_day, events > 3 * previous_day / 24 AS surge FROM p
