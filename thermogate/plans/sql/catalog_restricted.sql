SELECT candidate_id, dataset_id, classification, row_count, location_uri, allowed_use,
    retention.policy AS retention_policy, retention.ttl_days
FROM catalog_entries
WHERE classification ILIKE '%restricted%'
