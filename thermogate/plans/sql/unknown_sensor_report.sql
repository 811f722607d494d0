-- uses: winning_envelopes, normalize_registry
SELECT sensor_id, 'UNREGISTERED' AS finding, count(*) AS winners,
    count(*) FILTER (faults = ['REFERENCE']) AS recoverable,
    min(ingest_ts) AS first_arrival, max(ingest_ts) AS last_arrival
FROM winning_envelopes ANTI JOIN normalize_registry USING (sensor_id)
WHERE sensor_id IS NOT NULL
GROUP BY sensor_id
UNION ALL
SELECT sensor_id, 'SILENT', 0, 0, NULL, NULL FROM normalize_registry ANTI JOIN winning_envelopes USING (sensor_id)
