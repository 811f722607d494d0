-- uses: winning_envelopes
SELECT record_id,
    NOT list_contains(faults, 'REQUIRED') AS required_complete,
    NOT list_contains(faults, 'NUMERIC') AS finite_numeric,
    NOT list_contains(faults, 'UNIT') AS unit_supported,
    NOT list_has_any(faults, ['NUMERIC', 'UNIT', 'RANGE']) AS value_valid,
    NOT list_contains(faults, 'REFERENCE') AS sensor_known,
    NOT list_has_any(faults, ['TIME_PARSE', 'TIME_ORDER']) AS chronology_valid,
    lag_seconds,
    chronology_valid AND lag_seconds <= 900 AS timely,
    chronology_valid AND lag_seconds > 900 AS is_late
FROM winning_envelopes
