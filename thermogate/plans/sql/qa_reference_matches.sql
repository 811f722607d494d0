-- uses: normalized_candidate_rows
SELECT q.candidate_id, q.id AS record_id, count(r.candidate_id) > 0 AS matched,
    bool_and(coalesce(abs(temperature_c - reference_c) <= 0.05, false)) AS all_agree,
    bool_or(coalesce(abs(temperature_c - reference_c) <= 0.05, false)) AS any_agree,
    max(abs(temperature_c - reference_c))::DOUBLE AS max_difference
FROM (
    SELECT candidate_id, reference_c, nullif(upper(regexp_replace(record_id, '^\p{Zs}+|\p{Zs}+$', '', 'g')), '') AS id
    FROM candidate_manifests JOIN qa_reference USING (batch_id)
) q
LEFT JOIN normalized_candidate_rows r ON r.candidate_id = q.candidate_id AND r.record_id = q.id
WHERE q.id IS NOT NULL
GROUP BY 1, 2
