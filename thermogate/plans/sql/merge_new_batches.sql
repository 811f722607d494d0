-- uses: judged_envelopes, curate_observations
WITH earlier AS (
    SELECT DISTINCT ON (record_id) * FROM judged_envelopes
    WHERE eligible AND staged_at < TIMESTAMP '2026-02-05'
    ORDER BY record_id, place
)
SELECT record_id,
    CASE WHEN o.source_row IS NULL THEN 'INSERT' WHEN n.source_row IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS action,
    o.source_object AS old_source_object, o.source_row AS old_source_row,
    CAST(round(o.celsius * 100) / 100 AS DECIMAL(8, 2)) AS old_temperature_c,
    n.source_object AS new_source_object, n.source_row AS new_source_row, n.temperature_c AS new_temperature_c
FROM (SELECT * FROM earlier WHERE valid) o FULL JOIN curate_observations n USING (record_id)
WHERE o.source_object IS DISTINCT FROM n.source_object OR o.source_row IS DISTINCT FROM n.source_row
