-- uses: release_metrics
SELECT candidate_id, contract_id, CASE WHEN bool_or(fails) THEN 'REJECT' ELSE 'PASS' END AS decision,
    coalesce(string_agg(rule_id, ';' ORDER BY rule_id) FILTER (fails), '') AS failed_rules
FROM (SELECT *, denominator = 0 OR numerator / nullif(denominator, 0) < threshold AS fails FROM release_metrics)
WHERE contract_id IS NOT NULL
GROUP BY candidate_id, contract_id
