-- uses: typed_envelopes
SELECT source_object, source_row, record_id, sensor_id, unit, parsed, value_num, event_ts, ingest_ts
FROM typed_envelopes
