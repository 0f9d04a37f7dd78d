-- Attachments whose owning log call is missing.
WITH a AS (SELECT DISTINCT ON (source_id, seq, idx) * FROM attachments)
SELECT source_id, seq, idx, octet_length(encode(json)) AS json_bytes
FROM a WHERE NOT EXISTS (SELECT 1 FROM logs l WHERE l.source_id = a.source_id AND l.seq = a.seq)
