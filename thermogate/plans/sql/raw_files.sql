-- Every raw object with its physical lines (JSON Lines) or its non-empty records, header first (CSV).
SELECT *, CASE WHEN object_key LIKE '%.jsonl' THEN len(pieces) ELSE greatest(len(pieces) - 1, 0) END AS records
FROM (
    SELECT *, CASE WHEN object_key LIKE '%.jsonl'
        THEN regexp_extract_all(decode(content_bytes), '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+')
        ELSE regexp_extract_all(decode(content_bytes), '(?:"[^"]*"|[^\r\n])+') END AS pieces
    FROM store_objects
    WHERE area = 'raw'
)
