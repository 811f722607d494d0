-- uses: measure_quality_after
WITH sound_files AS (
    SELECT candidate_id, file.name
    FROM (SELECT candidate_id, folder_uri, unnest(artifacts) AS file FROM candidate_manifests)
    LEFT JOIN artifact_inventory i ON artifact_uri = folder_uri || '/' || file.name
    GROUP BY 1, 2
    HAVING bool_and(coalesce(file.sha256 = i.sha256, false))
), passed (candidate_id, check_name) AS (
    SELECT candidate_id, 'catalog_count' FROM catalog_entries GROUP BY 1 HAVING count(*) = 7
    UNION SELECT candidate_id, 'publication_status' FROM candidate_manifests
    WHERE publication_status = 'LOCAL_CANDIDATE_NOT_PUBLISHED'
    UNION SELECT candidate_id, split_part(name, '.', 1) || '_hash' FROM sound_files
    WHERE name IN ('curated.parquet', 'quarantine.csv', 'duplicates.csv')
    UNION SELECT candidate_id, 'conserved' FROM (SELECT candidate_id, reconciliation.* FROM candidate_manifests)
    WHERE n_raw = n_curated + n_quarantine + n_duplicates
    UNION SELECT candidate_id, 'acceptance_status' FROM candidate_manifests WHERE acceptance_status = 'ALL_PASS'
    UNION SELECT candidate_id, 'residual_quality' FROM measure_quality_after
    WHERE status = 'PASS' AND rule_id IN ('Q_TIMELINESS', 'Q_REFERENCE_COVERAGE', 'Q_REFERENCE_AGREEMENT')
    GROUP BY 1 HAVING count(*) = 3
    UNION SELECT candidate_id, 'retention_mode' FROM candidate_manifests WHERE retention_mode = 'DRY_RUN_ONLY'
)
SELECT c.*, CASE WHEN passed.check_name IS NULL THEN 'FAIL' ELSE 'PASS' END AS result
FROM (
    SELECT candidate_id, unnest([
        'catalog_count', 'publication_status', 'curated_hash', 'quarantine_hash', 'duplicates_hash', 'conserved',
        'acceptance_status', 'residual_quality', 'retention_mode'
    ]) AS check_name
    FROM candidate_manifests
) c
LEFT JOIN passed USING (candidate_id, check_name)
