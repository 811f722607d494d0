SELECT DISTINCT ON (candidate_id) candidate_id, review_id,
    CASE WHEN review_id IS NULL THEN 'NO_REVIEW'
        WHEN decision IS DISTINCT FROM 'APPROVED' OR release_authorized IS NOT TRUE THEN 'NOT_APPROVED'
        WHEN row_count = (SELECT count(*) FROM candidate_rows r WHERE r.candidate_id = m.candidate_id) THEN 'APPROVED'
        ELSE 'ROW_COUNT' END AS status
FROM candidate_manifests m LEFT JOIN owner_reviews ON candidate_sha256 = content_sha256
ORDER BY candidate_id, reviewed_at DESC NULLS LAST, review_id DESC
