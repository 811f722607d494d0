-- DuckDB's regular expressions differ from Java's in rare constructs, such as look-ahead.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(contract_json) THEN contract_json::JSON END AS doc FROM data_contracts
), extracted AS (
    SELECT *, doc ->> 'as_of' AS cutoff, doc ->> 'record_id_pattern' AS pattern,
        CASE WHEN regexp_full_match(cutoff, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ') AND cutoff NOT LIKE '0000%'
            THEN try_strptime(cutoff, '%Y-%m-%dT%H:%M:%SZ') END AS cutoff_ts,
        list_transform([
            'temperature_range_c.min', 'temperature_range_c.max', 'release_thresholds.required_completeness',
            'release_thresholds.business_key_uniqueness', 'release_thresholds.value_validity',
            'release_thresholds.sensor_consistency', 'release_thresholds.chronology',
            'release_thresholds.timeliness', 'release_thresholds.qa_coverage', 'release_thresholds.qa_agreement'
        ], lambda path: try_cast(json_extract(doc, '$.' || path)::VARCHAR AS DOUBLE)) AS numbers
    FROM documents
), judged AS (
    SELECT *,
        CASE WHEN sha256 <> sha256(contract_json) THEN 'CHECKSUM'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'MALFORMED'
            WHEN list_sort(list_distinct(json_extract(doc, '$.supported_units[*]')::VARCHAR[])) <> ['"C"', '"F"']
                THEN 'UNITS'
            WHEN cutoff_ts IS NOT NULL AND list_count(numbers) = 10
                AND list_min(numbers[3:]) >= 0 AND list_max(numbers[3:]) <= 1
                AND json_type(doc, '$.late_threshold_seconds') = 'UBIGINT'
                AND json_type(doc, '$.record_id_pattern') = 'VARCHAR'
                AND try(regexp_matches('', pattern)) IS NOT NULL THEN 'OK'
            ELSE 'INVALID' END AS status
    FROM extracted
)
SELECT judged.contract_id, judged.status, usable.* EXCLUDE (contract_id)
FROM judged LEFT JOIN (
    SELECT contract_id, cutoff_ts AS as_of, numbers[1] AS min_c, numbers[2] AS max_c,
        try_cast(doc ->> 'late_threshold_seconds' AS BIGINT) AS late_threshold_seconds, pattern AS record_id_pattern,
        numbers[3] AS required_completeness, numbers[4] AS business_key_uniqueness, numbers[5] AS value_validity,
        numbers[6] AS sensor_consistency, numbers[7] AS chronology, numbers[8] AS timeliness,
        numbers[9] AS qa_coverage, numbers[10] AS qa_agreement
    FROM judged WHERE status = 'OK'
) usable ON usable.contract_id = judged.contract_id
