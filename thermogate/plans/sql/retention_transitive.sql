-- uses: retention_plan, lineage_distances
SELECT DISTINCT ON (artifact_uri) artifact_uri,
    CASE WHEN node IS NULL THEN p.action ELSE 'KEEP_ACTIVE_DEPENDENCY' END AS action, node AS blocker_uri, hops
FROM retention_plan p LEFT JOIN (
    SELECT * FROM lineage_distances
    WHERE graph = 'all' AND node IN (SELECT artifact_uri FROM artifact_inventory WHERE in_use)
) ON origin = artifact_uri
WHERE p.action = 'ELIGIBLE_FOR_REVIEW'
ORDER BY artifact_uri, hops, node
