-- uses: winning_envelopes, winner_quality_flags
SELECT level, coalesce(name, '') AS scope, count(*) AS winners,
    count(*) FILTER (w.required_complete) AS required_complete,
    count(*) FILTER (w.value_valid) AS value_valid,
    count(*) FILTER (w.sensor_known) AS sensor_known,
    count(*) FILTER (w.chronology_valid) AS chronology_valid,
    count(*) FILTER (w.timely) AS timely,
    count(*) FILTER (valid) AS curated,
    sum(versions - 1)::BIGINT AS superseded,
    count(*) FILTER (w.timely) / nullif(count(*) FILTER (w.chronology_valid), 0) AS timeliness
FROM (
    SELECT f.*, valid, versions,
        unnest(['ALL', 'SITE', 'SENSOR', 'DAY', 'OBJECT']) AS level,
        unnest(['', site, sensor_id, CAST(ingest_ts::DATE AS VARCHAR), source_object]) AS name
    FROM winning_envelopes JOIN winner_quality_flags f USING (record_id)
) w
GROUP BY 1, 2
