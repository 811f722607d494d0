-- uses: raw_files, listed_objects
WITH compared AS (
    SELECT batch_id, object_key, count(uri) > 0 AS listed, count(object_uri) > 0 AS stored,
        CASE WHEN listed AND stored THEN bool_and(octet_length(content_bytes) IS NOT DISTINCT FROM bytes) END
            AS bytes_ok,
        CASE WHEN listed AND stored THEN bool_and(sha256(content_bytes) IS NOT DISTINCT FROM sha256) END AS sha256_ok,
        CASE WHEN listed AND stored THEN bool_and(f.records IS NOT DISTINCT FROM l.records) END AS records_ok
    FROM raw_files f FULL JOIN listed_objects l USING (batch_id, object_key)
    WHERE object_key IS NOT NULL AND batch_id IN (SELECT batch_id FROM raw_files)
    GROUP BY 1, 2
)
SELECT batch_id, object_key,
    CASE WHEN NOT listed THEN 'UNLISTED' WHEN NOT stored THEN 'MISSING'
        WHEN NOT bytes_ok OR NOT sha256_ok THEN 'INPUT_INTEGRITY'
        WHEN NOT records_ok THEN 'ROW_COUNT' ELSE 'OK' END AS status,
    bytes_ok, sha256_ok, records_ok
FROM compared
