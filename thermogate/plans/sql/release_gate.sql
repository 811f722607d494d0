-- uses: gate_stats, verify_candidate_digest, validated_entries, lineage_required_outputs
-- uses: listed_objects, changed_sources
WITH objections (candidate_id, code) AS (
    SELECT candidate_id, 'INTEGRITY' FROM verify_candidate_digest WHERE NOT digest_ok
    UNION SELECT candidate_id, 'LINEAGE' FROM lineage_required_outputs WHERE NOT ok
    UNION SELECT candidate_id, 'REQUIRED' FROM gate_stats WHERE required_failure_rows > 0
    UNION SELECT candidate_id, 'VALUE' FROM gate_stats WHERE out_of_range_rows > 0
    UNION SELECT candidate_id, 'UNIQUENESS' FROM gate_stats WHERE duplicate_rows > 0
    UNION SELECT candidate_id, 'COVERAGE' FROM gate_stats WHERE coalesce(qa_coverage, 0) < 1
    UNION SELECT candidate_id, 'AGREEMENT' FROM gate_stats WHERE coalesce(qa_agreement, 0) < 0.95
    UNION SELECT candidate_id, 'METADATA' FROM candidate_manifests
    WHERE candidate_id NOT IN (SELECT candidate_id FROM catalog_entries WHERE dataset_id = 'curated_candidate')
    UNION SELECT candidate_id, 'METADATA' FROM validated_entries e JOIN gate_stats s USING (candidate_id)
    WHERE failed_fields <> '' OR dataset_id = 'curated_candidate' AND e.row_count <> s.row_count
    UNION SELECT candidate_id, 'INPUT_INTEGRITY' FROM candidate_manifests
    WHERE batch_id NOT IN (SELECT batch_id FROM listed_objects) OR batch_id IN (SELECT batch_id FROM changed_sources)
)
SELECT candidate_id, CASE WHEN count(code) = 0 THEN 'PASS' ELSE 'REJECT' END AS decision,
    coalesce(string_agg(code, ';' ORDER BY code), '') AS reasons
FROM candidate_manifests LEFT JOIN objections USING (candidate_id)
GROUP BY candidate_id
