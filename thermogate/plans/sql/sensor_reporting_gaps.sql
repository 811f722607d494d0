-- uses: curate_observations, winning_envelopes
WITH steps AS (
    SELECT sensor_id, lag(event_time_utc) OVER (PARTITION BY sensor_id ORDER BY event_time_utc) AS gap_start,
        event_time_utc AS gap_end
    FROM curate_observations
)
SELECT *, date_diff('second', gap_start, gap_end) AS gap_seconds,
    (
        SELECT count(*) FROM winning_envelopes w
        WHERE NOT valid AND w.sensor_id = steps.sensor_id AND event_ts > gap_start AND event_ts < gap_end
    ) AS quarantined_inside
FROM steps
WHERE gap_seconds > 21600
