-- uses: normalized_candidate_rows
SELECT candidate_id, r.record_id, count(*) AS pairs,
    count(*) FILTER (abs(temperature_c - reference_c) <= 0.05) AS agreeing_pairs
FROM normalized_candidate_rows r JOIN candidate_manifests m USING (candidate_id)
JOIN qa_reference q ON q.batch_id = m.batch_id
    AND r.record_id = nullif(upper(regexp_replace(q.record_id, '^\p{Zs}+|\p{Zs}+$', '', 'g')), '')
GROUP BY 1, 2
