-- Every envelope with the rules it fails, whether or not they apply to it, and its place among its id's versions.
-- uses: typed_envelopes, normalize_registry
WITH tested AS (
    SELECT t.*, r.site,
        CASE unit WHEN 'C' THEN value_num WHEN 'F' THEN (value_num - 32) * 5 / 9 END AS celsius,
        date_diff('second', event_ts, ingest_ts) AS lag_seconds,
        list_filter([
            CASE WHEN NOT parsed THEN 'PARSE' END,
            CASE WHEN NOT regexp_full_match(coalesce(record_id, ''), 'R[0-9]{6,}') THEN 'KEY' END,
            CASE WHEN ingest_ts IS NULL THEN 'INGEST_PARSE' END
        ], lambda code: code IS NOT NULL) AS key_faults,
        list_filter([
            CASE WHEN has_blank THEN 'REQUIRED' END,
            CASE WHEN value_num IS NULL THEN 'NUMERIC' END,
            CASE WHEN coalesce(unit, '') NOT IN ('C', 'F') THEN 'UNIT' END,
            CASE WHEN celsius NOT BETWEEN -30 AND 60 THEN 'RANGE' END,
            CASE WHEN event_ts IS NULL THEN 'TIME_PARSE' END,
            CASE WHEN event_ts IS NOT NULL AND ingest_ts NOT BETWEEN event_ts AND TIMESTAMP '2026-02-09'
                THEN 'TIME_ORDER' END,
            CASE WHEN r.entries IS NULL THEN 'REFERENCE' END
        ], lambda code: code IS NOT NULL) AS faults
    FROM typed_envelopes t LEFT JOIN normalize_registry r USING (sensor_id)
)
SELECT *,
    len(key_faults) = 0 AS eligible,
    len(faults) = 0 AS valid,
    CASE WHEN len(key_faults) = 0 THEN row_number() OVER versions END AS place
FROM tested
WINDOW versions AS (PARTITION BY record_id, len(key_faults) = 0 ORDER BY ingest_ts DESC, source_object, source_row)
