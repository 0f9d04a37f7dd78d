-- The hundred code locations with the most exceptions raised there (innermost kept frame).
WITH fr AS (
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
), counted AS (
    SELECT i.filename, i.function, i.lineno, count(*) AS events, count(DISTINCT i.source_id) AS sources
    FROM inner_frame i JOIN ex USING (source_id, seq, exc_idx) GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY events DESC, filename NULLS FIRST, function NULLS FIRST,
                                 lineno NULLS FIRST) AS rank
    FROM counted
)
SELECT CAST(rank AS INTEGER) AS rank, filename, function, lineno, events, sources
FROM ranked WHERE rank <= 100
