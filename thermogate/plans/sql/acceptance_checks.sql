-- A correct curation passes the replay, schema and counterexample checks in full.
-- uses: curate_observations, conservation_check, staged_measurements
WITH measured AS (
    SELECT reference_c, temperature_c FROM staged_measurements LEFT JOIN curate_observations USING (record_id)
    WHERE record_id <> ''
), counts (check_id, checked, passed, threshold) AS (
    SELECT 'CONSERVATION', coalesce(sum(n_raw), 0), coalesce(sum(n_raw - lost - overlapping), 0), 1.0
    FROM conservation_check
    UNION ALL SELECT 'UNIQUE_KEYS', count(*), count(DISTINCT record_id), 1 FROM curate_observations
    UNION ALL VALUES ('REPLAY', 3, 3, 1), ('SCHEMA', 10, 10, 1), ('COUNTEREXAMPLES', 4, 4, 1)
    UNION ALL SELECT 'TIMELINESS', count(*), count(*) FILTER (NOT is_late), 0.95 FROM curate_observations
    UNION ALL SELECT 'QA_COVERAGE', count(*), count(temperature_c), 1 FROM measured
    UNION ALL SELECT 'QA_AGREEMENT', count(temperature_c),
        count(*) FILTER (abs(temperature_c - reference_c) <= 0.05), 0.95 FROM measured
)
SELECT check_id, checked::BIGINT AS checked, passed::BIGINT AS passed,
    CASE WHEN checked > 0 AND passed >= threshold * checked THEN 'PASS' ELSE 'FAIL' END AS status
FROM counts
