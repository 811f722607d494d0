SELECT dataset_id, place::INTEGER AS position, c.name AS column_name, c.type AS column_type, c.meaning, c.unit,
    c.nullable AS is_nullable, count(DISTINCT candidate_id) AS candidates
FROM (
    SELECT candidate_id, dataset_id, unnest(column_list) AS c, generate_subscripts(column_list, 1) AS place
    FROM catalog_entries
)
WHERE c IS NOT NULL
GROUP BY ALL
