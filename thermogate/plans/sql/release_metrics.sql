-- The eight metrics of every candidate, under each valid contract and, with a null contract_id, the standard one.
-- uses: normalized_candidate_rows, normalize_registry, qa_reference_matches, contract_parameters
WITH contracts AS (
    SELECT * FROM contract_parameters WHERE status = 'OK'
    UNION ALL SELECT NULL, 'OK', TIMESTAMP '2026-02-09', -30, 60, 900, '', 1, 1, 1, 1, 1, 0.95, 1, 0.95
), counts AS (
    SELECT m.candidate_id, rules, count(r.candidate_id) AS n,
        count(record_id || sensor_id || event_time_utc || ingest_time_utc || temperature_c) AS complete,
        count(DISTINCT record_id) AS ids,
        count(*) FILTER (temperature_c BETWEEN rules.min_c AND rules.max_c) AS plausible,
        count(entries) AS registered,
        count(*) FILTER (ingest_time_utc BETWEEN event_time_utc AND rules.as_of) AS ordered,
        count(*) FILTER (
            ingest_time_utc BETWEEN event_time_utc AND rules.as_of
            AND ingest_time_utc <= event_time_utc + to_seconds(rules.late_threshold_seconds)
        ) AS timely
    FROM (SELECT candidate_id, unnest((SELECT list(c) FROM contracts c)) AS rules FROM candidate_manifests) m
    LEFT JOIN normalized_candidate_rows r ON r.candidate_id = m.candidate_id
    LEFT JOIN normalize_registry USING (sensor_id)
    GROUP BY 1, 2
), measured AS (
    SELECT candidate_id, count(record_id) AS wanted, count(*) FILTER (matched) AS found,
        count(*) FILTER (all_agree) AS agreeing
    FROM candidate_manifests LEFT JOIN qa_reference_matches USING (candidate_id)
    GROUP BY candidate_id
)
SELECT candidate_id, rules.contract_id,
    unnest([
        'Q_REQUIRED_COMPLETENESS', 'Q_BUSINESS_KEY_UNIQUENESS', 'Q_VALUE_VALIDITY', 'Q_REFERENTIAL_CONSISTENCY',
        'Q_TEMPORAL_CONSISTENCY', 'Q_TIMELINESS', 'Q_REFERENCE_COVERAGE', 'Q_REFERENCE_AGREEMENT'
    ]) AS rule_id,
    unnest([complete, ids, plausible, registered, ordered, timely, found, agreeing]) AS numerator,
    unnest([n, n, n, n, n, ordered, wanted, found]) AS denominator,
    unnest([
        rules.required_completeness, rules.business_key_uniqueness, rules.value_validity, rules.sensor_consistency,
        rules.chronology, rules.timeliness, rules.qa_coverage, rules.qa_agreement
    ]) AS threshold
FROM counts JOIN measured USING (candidate_id)
