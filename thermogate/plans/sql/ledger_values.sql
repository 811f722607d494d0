-- Every envelope as the ledgers show it: empty text is null.
-- uses: judged_envelopes
SELECT source_object, source_row, nullif(source_sha256, '') AS source_sha256, record_id, sensor_id,
    nullif(event_time, '') AS event_time, nullif(ingest_time, '') AS ingest_time, nullif(reading, '') AS reading,
    unit, nullif(operator_email, '') AS operator_email, nullif(raw_payload, '') AS raw_payload,
    place, CASE WHEN place = 1 THEN faults ELSE key_faults END AS reasons
FROM judged_envelopes
