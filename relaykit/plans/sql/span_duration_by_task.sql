-- Spans per starting task and operation; the first finish ends a span and may replace its operation.
WITH m AS (SELECT DISTINCT ON (source_id, seq) * FROM span_marks),
s AS (SELECT DISTINCT ON (source_id, span_id) * FROM m WHERE kind = 'start' ORDER BY source_id, span_id, seq),
f AS (SELECT DISTINCT ON (source_id, span_id) * FROM m WHERE kind = 'finish' ORDER BY source_id, span_id, seq),
d AS (SELECT s.source_id, s.task_id, coalesce(f.op, s.op) AS op, f.seq AS finish_seq,
             (epoch_us(f.ts) - epoch_us(s.ts)) / 1e6 AS seconds
      FROM s LEFT JOIN f USING (source_id, span_id))
SELECT source_id, task_id, op, count(*) AS spans, count(*) - count(finish_seq) AS open_spans,
       sum(seconds) AS total_s, max(seconds) AS max_s
FROM d GROUP BY source_id, task_id, op
