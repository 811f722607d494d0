-- uses: judged_envelopes
WITH pairs AS (
    SELECT l.record_id,
        CASE WHEN w.ingest_ts > l.ingest_ts THEN 'ARRIVAL'
            WHEN w.ingest_ts < l.ingest_ts OR w.source_object > l.source_object THEN 'VIOLATION'
            WHEN w.source_object < l.source_object THEN 'OBJECT'
            WHEN w.source_row < l.source_row THEN 'ROW'
            ELSE 'VIOLATION' END AS decided_by
    FROM judged_envelopes l JOIN judged_envelopes w ON l.record_id = w.record_id
    WHERE l.place > 1 AND w.place = 1
)
SELECT decided_by, count(record_id) AS pairs, count(DISTINCT record_id) AS record_ids
FROM (SELECT unnest(['ARRIVAL', 'OBJECT', 'ROW', 'VIOLATION']) AS decided_by) LEFT JOIN pairs USING (decided_by)
GROUP BY decided_by
