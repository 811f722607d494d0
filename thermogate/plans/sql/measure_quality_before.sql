-- Each rule is a list of outcomes, one per member of its cohort; a null is no member.
-- uses: judged_envelopes, winner_quality_flags
WITH outcomes (rule_id, counted) AS (
    SELECT 'Q_REQUIRED_COMPLETENESS', required_complete FROM winner_quality_flags
    UNION ALL SELECT 'Q_VALUE_VALIDITY', value_valid FROM winner_quality_flags
    UNION ALL SELECT 'Q_REFERENTIAL_CONSISTENCY', sensor_known FROM winner_quality_flags
    UNION ALL SELECT 'Q_TEMPORAL_CONSISTENCY', chronology_valid FROM winner_quality_flags
    UNION ALL SELECT 'Q_TIMELINESS', timely FROM winner_quality_flags WHERE chronology_valid
    UNION ALL SELECT 'Q_BUSINESS_KEY_UNIQUENESS', place = 1 FROM judged_envelopes WHERE eligible
    UNION ALL SELECT 'Q_INTAKE_REQUIRED_FAILURES', has_blank FROM judged_envelopes WHERE parsed
    UNION ALL SELECT unnest([
        'Q_REQUIRED_COMPLETENESS', 'Q_VALUE_VALIDITY', 'Q_REFERENTIAL_CONSISTENCY', 'Q_TEMPORAL_CONSISTENCY',
        'Q_TIMELINESS', 'Q_BUSINESS_KEY_UNIQUENESS', 'Q_INTAKE_REQUIRED_FAILURES'
    ]), NULL
)
SELECT rule_id, count(*) FILTER (counted) AS numerator, count(counted) AS denominator,
    numerator / nullif(denominator, 0) AS value,
    (CASE rule_id WHEN 'Q_INTAKE_REQUIRED_FAILURES' THEN NULL WHEN 'Q_TIMELINESS' THEN 0.95 ELSE 1 END)::DOUBLE
        AS threshold,
    CASE WHEN threshold IS NULL THEN 'INFO' ELSE 'BLOCK' END AS severity,
    CASE WHEN denominator = 0 THEN 'NOT_EVALUATED' WHEN threshold IS NULL THEN 'OBSERVED'
        WHEN value >= threshold THEN 'PASS' ELSE 'FAIL' END AS status
FROM outcomes
GROUP BY rule_id
