-- The shortest distance between any two connected datasets, over all edges and over those that are not stripped.
-- uses: lineage_edges
WITH RECURSIVE edges AS (
    SELECT DISTINCT tail, head, unnest(CASE WHEN stripped THEN ['all'] ELSE ['all', 'unstripped'] END) AS graph
    FROM lineage_edges
), paths (graph, origin, node, hops) USING KEY (graph, origin, node) AS (
    SELECT graph, tail, head, 1 FROM edges
    UNION ALL
    SELECT DISTINCT p.graph, p.origin, e.head, p.hops + 1
    FROM paths p JOIN edges e ON e.graph = p.graph AND e.tail = p.node
    LEFT JOIN recurring.paths seen ON seen.graph = p.graph AND seen.origin = p.origin AND seen.node = e.head
    WHERE seen.hops IS NULL
)
SELECT * FROM paths WHERE origin <> node
