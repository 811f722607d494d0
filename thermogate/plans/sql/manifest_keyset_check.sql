WITH keys AS (
    SELECT batch_id, coalesce(key, '(null)') AS name, count(*) FILTER (NOT expected) AS listed,
        bool_or(expected) AS wanted
    FROM (
        SELECT batch_id, unnest(objects).key AS key, false AS expected FROM trusted_manifests
        UNION ALL
        SELECT batch_id, unnest(['observations_a.csv', 'observations_b.jsonl', 'qa_reference.csv', 'sensors.csv']), true
        FROM trusted_manifests
    )
    GROUP BY 1, 2
)
SELECT batch_id,
    coalesce(string_agg(name, ';' ORDER BY name) FILTER (listed = 0), '') AS missing_keys,
    coalesce(string_agg(name, ';' ORDER BY name) FILTER (NOT wanted), '') AS unexpected_keys,
    coalesce(string_agg(name, ';' ORDER BY name) FILTER (listed > 1), '') AS repeated_keys,
    bool_and(wanted AND listed = 1) AS ok
FROM keys
GROUP BY batch_id
