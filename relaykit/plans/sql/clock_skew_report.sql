-- Per source: records, backward clock steps in seq order and the largest step back in seconds.
WITH r AS (
    SELECT DISTINCT ON (source_id, seq) source_id, seq, ts FROM logs
    UNION ALL
    SELECT source_id, seq, min(ts) FROM exceptions GROUP BY source_id, seq
    UNION ALL
    SELECT DISTINCT ON (source_id, seq) source_id, seq, ts FROM span_marks
), p AS (
    SELECT source_id, ts, lag(ts) OVER (PARTITION BY source_id ORDER BY seq) AS prev FROM r
)
SELECT source_id, count(*) AS records, count(*) FILTER (WHERE ts < prev) AS inversions,
       coalesce(max((epoch_us(prev) - epoch_us(ts)) / 1e6) FILTER (WHERE ts < prev), 0.0) AS max_back_s
FROM p GROUP BY source_id
