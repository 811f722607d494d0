-- uses: changed_sources, lineage_distances
WITH suspects AS (
    SELECT DISTINCT uri FROM changed_sources
    WHERE uri IS NOT NULL AND batch_id IN (SELECT batch_id FROM candidate_manifests)
), affected (suspect_uri, dataset_uri, hops) AS (
    SELECT uri, uri, 0 FROM suspects
    UNION ALL SELECT origin, node, hops FROM lineage_distances JOIN suspects ON origin = uri WHERE graph = 'all'
)
SELECT affected.*, coalesce(in_use, false) AS in_use
FROM affected LEFT JOIN artifact_inventory ON artifact_uri = dataset_uri
