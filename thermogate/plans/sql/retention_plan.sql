-- uses: lineage_edges
SELECT artifact_uri,
    CASE data_class WHEN 'raw_source' THEN 30 WHEN 'curated_candidate' THEN 90
        WHEN 'quarantine_and_duplicates' THEN 7 WHEN 'audit_evidence' THEN 180 END AS ttl_days,
    clock_at + to_days(ttl_days) AS expires_at,
    CASE WHEN length(hold_reason) > 0 THEN 'KEEP_HOLD'
        WHEN in_use OR artifact_uri IN (
            SELECT tail FROM lineage_edges JOIN artifact_inventory made ON made.artifact_uri = head WHERE made.in_use
        ) THEN 'KEEP_ACTIVE_DEPENDENCY'
        WHEN expires_at <= TIMESTAMP '2026-02-09' THEN 'ELIGIBLE_FOR_REVIEW'
        ELSE 'KEEP_NOT_EXPIRED' END AS action
FROM artifact_inventory
