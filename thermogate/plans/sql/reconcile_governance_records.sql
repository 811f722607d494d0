-- uses: completed_outputs
WITH claims (uri, origin, digest, row_count) AS (
    SELECT artifact_uri, 1, sha256, NULL FROM artifact_inventory
    UNION SELECT location_uri, 2, provenance.sha256, row_count FROM catalog_entries
    UNION SELECT uri, 3, version, row_count FROM completed_outputs
)
SELECT uri, bool_or(origin = 1) AS in_inventory, bool_or(origin = 2) AS in_catalog, bool_or(origin = 3) AS in_lineage,
    count(DISTINCT digest) AS digests, count(DISTINCT row_count) AS row_counts,
    greatest(digests, row_counts) > 1 AS conflicting
FROM claims
WHERE uri IS NOT NULL
GROUP BY uri
