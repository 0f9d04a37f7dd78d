-- Frames of exceptions that were never recorded, per capture and exception index.
SELECT source_id, seq, exc_idx, count(DISTINCT frame_idx) AS frames
FROM frames f
WHERE NOT EXISTS (SELECT 1 FROM exceptions e
                  WHERE e.source_id = f.source_id AND e.seq = f.seq AND e.exc_idx = f.exc_idx)
GROUP BY ALL
