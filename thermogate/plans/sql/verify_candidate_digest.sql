SELECT candidate_id, count(line) AS row_count,
    content_sha256 IS NOT DISTINCT FROM sha256(coalesce(string_agg(line, chr(10) ORDER BY line), '')) AS digest_ok
FROM candidate_manifests LEFT JOIN (
    SELECT candidate_id, concat(
        record_id, '|', sensor_id, '|', site, '|', strftime(event_time_utc, '%Y-%m-%dT%H:%M:%SZ'), '|',
        strftime(ingest_time_utc, '%Y-%m-%dT%H:%M:%SZ'), '|', temperature_c, '|', is_late, '|',
        source_object, '|', source_row, '|', source_sha256
    ) AS line
    FROM candidate_rows
) USING (candidate_id)
GROUP BY candidate_id, content_sha256
