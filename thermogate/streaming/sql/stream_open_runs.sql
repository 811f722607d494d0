SELECT run_id, CASE WHEN bool_and(event_type = 'START') THEN 'OPEN' ELSE 'FAILED' END AS state,
    min(job_name) AS job_name, min(event_time) FILTER (event_type = 'START') AS started_at,
    max(event_time) AS last_event_at
FROM lineage_events ANTI JOIN (SELECT run_id FROM lineage_events WHERE event_type = 'COMPLETE') USING (run_id)
WHERE run_id IS NOT NULL AND event_type IN ('START', 'FAIL', 'ABORT')
GROUP BY run_id
