-- uses: winning_envelopes
SELECT record_id, sensor_id, site, event_ts AS event_time_utc, ingest_ts AS ingest_time_utc,
    CAST(round(celsius * 100) / 100 AS DECIMAL(8, 2)) AS temperature_c, lag_seconds > 900 AS is_late,
    source_object, source_row, source_sha256
FROM winning_envelopes
WHERE valid
