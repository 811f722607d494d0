-- Curated rows meet the first five rules by construction.
-- uses: measure_quality_before, curate_observations
SELECT *, after_numerator / nullif(after_denominator, 0) AS after_value
FROM (
    SELECT rule_id,
        list_position([
            'Q_REQUIRED_COMPLETENESS', 'Q_BUSINESS_KEY_UNIQUENESS', 'Q_VALUE_VALIDITY',
            'Q_REFERENTIAL_CONSISTENCY', 'Q_TEMPORAL_CONSISTENCY', 'Q_TIMELINESS'
        ], rule_id) AS position,
        numerator AS before_numerator, denominator AS before_denominator, value AS before_value,
        CASE WHEN rule_id = 'Q_TIMELINESS' THEN (SELECT count(*) FROM curate_observations WHERE NOT is_late)
            ELSE (SELECT count(*) FROM curate_observations) END AS after_numerator,
        (SELECT count(*) FROM curate_observations) AS after_denominator
    FROM measure_quality_before
    WHERE severity = 'BLOCK'
)
