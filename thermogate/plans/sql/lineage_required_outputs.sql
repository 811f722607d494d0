-- uses: completed_outputs
SELECT candidate_id, coalesce(string_agg(wanted, ';' ORDER BY wanted) FILTER (name IS NULL), '') AS missing_outputs,
    missing_outputs = '' AS ok
FROM (SELECT *, unnest(['curated.parquet', 'duplicates.csv', 'quarantine.csv']) AS wanted FROM candidate_manifests)
LEFT JOIN completed_outputs ON namespace = folder_uri AND name = wanted
GROUP BY candidate_id
