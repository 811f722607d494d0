-- uses: listed_objects
WITH graded AS (
    SELECT candidate_id, coalesce((
        SELECT max(CASE WHEN l.sha256 = source_sha256 AND source_row BETWEEN 1 AND l.records THEN 3
            WHEN l.sha256 = source_sha256 THEN 2 ELSE 1 END)
        FROM listed_objects l WHERE l.batch_id = m.batch_id AND l.uri = source_object
    ), 0) AS grade
    FROM candidate_manifests m JOIN candidate_rows USING (candidate_id)
), reused AS (
    SELECT candidate_id FROM candidate_rows WHERE source_object IS NOT NULL AND source_row IS NOT NULL
    GROUP BY candidate_id, source_object, source_row HAVING count(*) > 1
)
SELECT m.candidate_id, count(*) FILTER (grade = 0) AS unknown_object, count(*) FILTER (grade = 1) AS wrong_digest,
    count(*) FILTER (grade = 2) AS invented_row, count(*) FILTER (grade = 3) AS traced,
    (SELECT count(*) FROM reused WHERE reused.candidate_id = m.candidate_id) AS reused_keys
FROM candidate_manifests m LEFT JOIN graded USING (candidate_id)
GROUP BY m.candidate_id
