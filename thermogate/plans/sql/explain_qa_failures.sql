-- uses: staged_measurements, typed_envelopes, winning_envelopes, curate_observations
SELECT DISTINCT q.id AS record_id,
    CASE WHEN c.record_id IS NOT NULL THEN 'DISAGREES' WHEN w.record_id IS NOT NULL THEN 'QUARANTINED'
        WHEN EXISTS (SELECT 1 FROM typed_envelopes t WHERE t.record_id = q.id) THEN 'INELIGIBLE'
        ELSE 'NOT_RECEIVED' END AS cause,
    w.faults[1] AS primary_reason, w.source_object, w.source_row, c.temperature_c
FROM (
    SELECT nullif(upper(regexp_replace(record_id, '^\p{Zs}+|\p{Zs}+$', '', 'g')), '') AS id, reference_c
    FROM staged_measurements
) q
LEFT JOIN winning_envelopes w ON w.record_id = q.id
LEFT JOIN curate_observations c ON c.record_id = q.id
WHERE q.id IS NOT NULL AND NOT coalesce(abs(temperature_c - reference_c) <= 0.05, false)
