WITH pairs AS (
    SELECT candidate_id, lag(candidate_id) OVER (PARTITION BY batch_id ORDER BY created_at, candidate_id) AS previous
    FROM candidate_manifests
    QUALIFY previous IS NOT NULL
), contents AS (
    SELECT candidate_id AS member, coalesce(record_id, '') AS record_id, list_sort(list(json_array(
        sensor_id, site, event_time_utc, ingest_time_utc, temperature_c, is_late,
        source_object, source_row, source_sha256
    )::VARCHAR)) AS held
    FROM candidate_rows
    GROUP BY 1, 2
)
SELECT candidate_id, record_id, previous AS previous_candidate_id,
    CASE WHEN o.held IS NULL THEN 'ADDED' WHEN n.held IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change,
    coalesce(len(o.held), 0) AS old_rows, coalesce(len(n.held), 0) AS new_rows
FROM (SELECT * FROM pairs JOIN contents ON member = previous) o
FULL JOIN (SELECT * FROM pairs JOIN contents ON member = candidate_id) n USING (candidate_id, previous, record_id)
WHERE o.held IS DISTINCT FROM n.held
