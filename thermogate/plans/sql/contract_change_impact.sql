-- uses: judged_envelopes, contract_parameters
WITH trials AS (
    SELECT *, unnest((SELECT list(c) FROM contract_parameters c WHERE status = 'OK')) AS rules FROM judged_envelopes
)
SELECT rules.contract_id,
    CASE WHEN NOT eligible THEN key_faults[1] WHEN place > 1 THEN 'SUPERSEDED' WHEN NOT valid THEN faults[1]
        WHEN lag_seconds > 900 THEN 'LATE' ELSE 'ON_TIME' END AS old_outcome,
    CASE WHEN NOT parsed THEN 'PARSE'
        WHEN record_id IS NULL OR NOT regexp_full_match(record_id, rules.record_id_pattern) THEN 'KEY'
        WHEN ingest_ts IS NULL THEN 'INGEST_PARSE'
        WHEN new_place > 1 THEN 'SUPERSEDED'
        WHEN faults[1] IN ('REQUIRED', 'NUMERIC', 'UNIT') THEN faults[1]
        WHEN celsius NOT BETWEEN rules.min_c AND rules.max_c THEN 'RANGE'
        WHEN event_ts IS NULL THEN 'TIME_PARSE'
        WHEN ingest_ts NOT BETWEEN event_ts AND rules.as_of THEN 'TIME_ORDER'
        WHEN list_contains(faults, 'REFERENCE') THEN 'REFERENCE'
        WHEN lag_seconds > rules.late_threshold_seconds THEN 'LATE' ELSE 'ON_TIME' END AS new_outcome,
    count(*) AS records
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY rules.contract_id, record_id, parsed ORDER BY ingest_ts DESC NULLS LAST, source_object, source_row
    ) AS new_place
    FROM trials
)
GROUP BY ALL
