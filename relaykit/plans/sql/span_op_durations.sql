-- Time spent per span operation over finished spans.
WITH m AS (
    SELECT DISTINCT ON (source_id, seq) * FROM span_marks
), st AS (
    SELECT * FROM m WHERE kind = 'start'
), fin AS (
    SELECT source_id, span_id, arg_min(ts, seq) AS fts, arg_min(op, seq) AS fop, count(*) AS n
    FROM m WHERE kind = 'finish' GROUP BY ALL
), sp AS (
    SELECT DISTINCT ON (s.source_id, s.span_id) s.source_id, s.span_id, s.ts AS start_timestamp,
           f.fts AS timestamp, coalesce(f.fop, s.op) AS op, f.n AS finish_count
    FROM st s LEFT JOIN fin f USING (source_id, span_id)
    ORDER BY s.source_id, s.span_id, s.seq
), d AS (
    SELECT op, (epoch_us(timestamp) - epoch_us(start_timestamp)) / 1e6 AS dur
    FROM sp WHERE timestamp IS NOT NULL
)
SELECT op, count(*) AS spans, sum(dur) AS total_s, sum(dur) / count(*) AS mean_s, max(dur) AS max_s
FROM d GROUP BY op
