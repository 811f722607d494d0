-- uses: lineage_edges, lineage_distances
SELECT node AS dataset_uri, origin AS source_uri, hops
FROM lineage_distances
WHERE graph = 'all' AND origin NOT IN (SELECT head FROM lineage_edges)
