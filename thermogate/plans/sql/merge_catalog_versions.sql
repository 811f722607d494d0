-- uses: validated_entries
SELECT DISTINCT ON (batch_id, dataset_id) batch_id, dataset_id, candidate_id, steward, location_uri, row_count,
    count(DISTINCT candidate_id) OVER (PARTITION BY batch_id, dataset_id) AS versions
FROM validated_entries JOIN candidate_manifests USING (candidate_id)
WHERE failed_fields = ''
ORDER BY batch_id, dataset_id, created_at DESC, candidate_id DESC, steward, location_uri, row_count
