-- uses: winning_envelopes
WITH registered AS (
    SELECT nullif(upper(regexp_replace(sensor_id, '^\p{Zs}+|\p{Zs}+$', '', 'g')), '') AS sensor_id, min(site) AS site
    FROM sensor_registrations
    GROUP BY 1
),
affected AS (
    SELECT w.* REPLACE (r.site AS site), faults = ['REFERENCE'] AS freed
    FROM winning_envelopes w JOIN registered r USING (sensor_id)
    WHERE list_contains(faults, 'REFERENCE')
)
SELECT record_id, sensor_id,
    CASE WHEN freed THEN site END AS site,
    CASE WHEN freed THEN event_ts END AS event_time_utc,
    CASE WHEN freed THEN ingest_ts END AS ingest_time_utc,
    CASE WHEN freed THEN CAST(round(celsius * 100) / 100 AS DECIMAL(8, 2)) END AS temperature_c,
    CASE WHEN freed THEN lag_seconds > 900 END AS is_late,
    source_object, source_row, source_sha256,
    CASE WHEN freed THEN 'REQUALIFIED' ELSE 'STILL_QUARANTINED' END AS action,
    CASE WHEN NOT freed THEN array_to_string(faults[:-2], ';') END AS remaining_reasons
FROM affected
