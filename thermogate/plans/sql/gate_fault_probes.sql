-- What each fault must do to a candidate that passes. Spoiling or losing a measured row may also cost the agreement.
-- uses: release_gate, gate_stats, qa_reference_matches
WITH first_rows AS (
    SELECT candidate_id, nullif(upper(regexp_replace(first_id, '^\p{Zs}+|\p{Zs}+$', '', 'g')), '') AS first_id
    FROM (SELECT candidate_id, min(record_id) AS first_id FROM candidate_rows GROUP BY candidate_id)
), stakes AS (
    SELECT candidate_id, arg_min(any_agree, record_id) AS lost_row_agreed,
        bool_or(any_agree AND record_id = first_id) AS spoiled_row_agreed
    FROM qa_reference_matches JOIN first_rows USING (candidate_id)
    GROUP BY candidate_id
), passing AS (
    SELECT candidate_id, (qa_agreeing_ids - 1) / nullif(qa_rows, 0) < 0.95 AS on_the_edge,
        CASE WHEN on_the_edge AND spoiled_row_agreed THEN 'AGREEMENT;' ELSE '' END AS of_spoiling,
        CASE WHEN on_the_edge AND lost_row_agreed THEN 'AGREEMENT;' ELSE '' END AS of_losing
    FROM release_gate JOIN gate_stats USING (candidate_id) JOIN stakes USING (candidate_id)
    WHERE decision = 'PASS'
)
SELECT candidate_id, probe_id, CASE WHEN reasons = '' THEN 'PASS' ELSE 'REJECT' END AS decision, reasons,
    probe_id = 'P01' AS eligible_for_review
FROM (
    SELECT candidate_id, unnest(['P01', 'P02', 'P03', 'P04', 'P05', 'P06', 'P07', 'P08']) AS probe_id,
        unnest([
            '', of_spoiling || 'VALUE', of_spoiling || 'REQUIRED', 'UNIQUENESS',
            'METADATA', 'INPUT_INTEGRITY', 'LINEAGE', of_losing || 'COVERAGE'
        ]) AS reasons
    FROM passing
)
