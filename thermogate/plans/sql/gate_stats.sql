-- uses: qa_reference_matches
WITH content AS (
    SELECT m.candidate_id, batch_id, count(r.candidate_id) AS row_count,
        count(DISTINCT record_id) AS distinct_record_ids, row_count - distinct_record_ids AS duplicate_rows,
        row_count - count(temperature_c) AS null_temperature_rows,
        count(*) FILTER (temperature_c NOT BETWEEN -30 AND 60) AS out_of_range_rows,
        row_count - count(
            record_id || sensor_id || site || event_time_utc || ingest_time_utc || temperature_c || is_late
            || source_object || source_row || source_sha256
        ) AS required_failure_rows
    FROM candidate_manifests m LEFT JOIN candidate_rows r ON r.candidate_id = m.candidate_id
    GROUP BY 1, 2
)
SELECT *, qa_matched_ids / nullif(qa_rows, 0) AS qa_coverage, qa_agreeing_ids / nullif(qa_rows, 0) AS qa_agreement
FROM (
    SELECT * EXCLUDE (batch_id),
        (SELECT count(*) FROM qa_reference q WHERE q.batch_id = c.batch_id) AS qa_rows,
        (SELECT count(*) FROM qa_reference_matches q WHERE q.candidate_id = c.candidate_id AND matched)
            AS qa_matched_ids,
        (SELECT count(*) FROM qa_reference_matches q WHERE q.candidate_id = c.candidate_id AND any_agree)
            AS qa_agreeing_ids
    FROM content c
)
