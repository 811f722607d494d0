-- uses: release_metrics
SELECT candidate_id, rule_id, numerator, denominator, numerator / nullif(denominator, 0) AS value, threshold,
    CASE WHEN denominator = 0 THEN 'NOT_EVALUATED' WHEN value >= threshold THEN 'PASS' ELSE 'FAIL' END AS status
FROM release_metrics
WHERE contract_id IS NULL
