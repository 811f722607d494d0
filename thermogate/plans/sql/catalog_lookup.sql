SELECT candidate_id, title, owner_name, steward, classification, allowed_use, location_uri, row_count,
    len(column_list)::INTEGER AS column_count, retention.ttl_days, provenance.sha256 AS artifact_sha256
FROM catalog_entries
WHERE dataset_id = 'curated_candidate'
