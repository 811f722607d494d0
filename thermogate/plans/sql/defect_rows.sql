-- uses: judged_envelopes
WITH findings AS (
    SELECT key_faults[1] AS fault, 'Parsed intake' AS population, * FROM judged_envelopes WHERE NOT eligible
    UNION ALL SELECT 'DUPLICATE_VERSION', 'Key-eligible records before deduplication', * FROM judged_envelopes
    WHERE place > 1
    UNION ALL SELECT unnest(faults), 'Deterministic winners W', * FROM judged_envelopes WHERE place = 1
    UNION ALL SELECT 'LATE_RETAINED', 'Chronologically valid winners W', * FROM judged_envelopes
    WHERE place = 1 AND lag_seconds > 900 AND NOT list_contains(faults, 'TIME_ORDER')
)
SELECT
    CASE fault WHEN 'PARSE' THEN 'PARSE_FAILURE' WHEN 'KEY' THEN 'INVALID_RECORD_ID'
        WHEN 'INGEST_PARSE' THEN 'INGEST_TIME_PARSE' WHEN 'REQUIRED' THEN 'REQUIRED_FIELD_MISSING'
        WHEN 'NUMERIC' THEN 'NUMERIC_INVALID' WHEN 'UNIT' THEN 'UNIT_UNSUPPORTED'
        WHEN 'RANGE' THEN 'VALUE_OUT_OF_RANGE' WHEN 'TIME_PARSE' THEN 'EVENT_TIME_PARSE'
        WHEN 'REFERENCE' THEN 'UNKNOWN_SENSOR' ELSE fault END AS defect_code,
    source_object, source_row, population, record_id, sensor_id
FROM findings
