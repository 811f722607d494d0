-- A row of nulls in each dataset makes its columns appear even when it is empty.
-- uses: defect_rows
WITH cells (dataset, column_name, cell) AS (
    SELECT 'candidate_rows', unnest(['record_id', 'sensor_id', 'site', 'source_object', 'source_sha256']),
        unnest([record_id, sensor_id, site, source_object, source_sha256])
    FROM (SELECT * FROM candidate_rows UNION ALL BY NAME SELECT NULL AS record_id)
    UNION ALL
    SELECT 'defect_rows', unnest(['record_id', 'sensor_id', 'source_object']),
        unnest([record_id, sensor_id, source_object])
    FROM (SELECT * FROM defect_rows UNION ALL BY NAME SELECT NULL AS record_id)
)
SELECT dataset, column_name, count(cell) AS scanned, count(*) FILTER (cell LIKE '%@%') AS leaks,
    CASE WHEN leaks = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM cells
GROUP BY dataset, column_name
