SELECT candidate_id, count(r.candidate_id) AS row_count, count(late) AS chronologically_valid,
    count(*) FILTER (late) AS late_rows, late_rows / nullif(chronologically_valid, 0) AS late_fraction,
    count(late) FILTER (is_late IS DISTINCT FROM late) AS wrong_flags
FROM candidate_manifests LEFT JOIN (
    SELECT *, CASE WHEN ingest_time_utc BETWEEN event_time_utc AND TIMESTAMP '2026-02-09'
        THEN ingest_time_utc > event_time_utc + INTERVAL 900 SECOND END AS late
    FROM candidate_rows
) r USING (candidate_id)
GROUP BY candidate_id
