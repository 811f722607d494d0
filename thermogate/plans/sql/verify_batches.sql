-- uses: raw_files, verify_objects, manifest_keyset_check
SELECT batch_id,
    CASE WHEN ok IS NULL THEN 'NO_MANIFEST' WHEN NOT ok THEN 'KEY_SET'
        WHEN list_has_any(statuses, ['MISSING', 'INPUT_INTEGRITY']) THEN 'INPUT_INTEGRITY'
        WHEN list_contains(statuses, 'ROW_COUNT') THEN 'ROW_COUNT' ELSE 'VERIFIED' END AS status,
    CASE WHEN status = 'VERIFIED' THEN observations::BIGINT END AS observation_rows
FROM (SELECT batch_id, list(status) AS statuses FROM verify_objects GROUP BY batch_id)
LEFT JOIN manifest_keyset_check USING (batch_id)
LEFT JOIN (
    SELECT batch_id, sum(records) AS observations FROM raw_files
    WHERE object_key IN ('observations_a.csv', 'observations_b.jsonl') GROUP BY batch_id
) USING (batch_id)
