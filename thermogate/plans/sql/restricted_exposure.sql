-- uses: catalog_restricted, lineage_distances
SELECT DISTINCT ON (node) node AS dataset_uri, origin AS restricted_uri, hops
FROM lineage_distances
SEMI JOIN catalog_restricted r ON r.location_uri = origin
ANTI JOIN catalog_restricted n ON n.location_uri = node
WHERE graph = 'unstripped'
ORDER BY node, hops, origin
