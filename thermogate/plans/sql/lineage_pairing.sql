SELECT run_id, count(*) FILTER (event_type = 'START') AS starts, count(*) FILTER (event_type = 'COMPLETE') AS completes,
    count(*) FILTER (coalesce(event_type, '') NOT IN ('START', 'COMPLETE')) AS others,
    starts = 1 AND completes = 1 AS paired,
    min(event_time) FILTER (event_type = 'START') AS started_at,
    max(event_time) FILTER (event_type = 'COMPLETE') AS completed_at,
    date_sub('second', started_at, completed_at) AS duration_seconds
FROM lineage_events
WHERE run_id IS NOT NULL
GROUP BY run_id
