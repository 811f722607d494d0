-- uses: curate_observations, quarantine_ledger, duplicate_ledger
WITH placed AS (
    SELECT source_object, source_row, list(output) AS outputs
    FROM (
        SELECT source_object, source_row, 'curated' AS output FROM curate_observations
        UNION ALL SELECT source_object, source_row, 'quarantine' FROM quarantine_ledger
        UNION ALL SELECT source_object, source_row, 'duplicates' FROM duplicate_ledger
    )
    GROUP BY ALL
)
SELECT source_object, count(batch_id) AS n_raw,
    count(*) FILTER (list_contains(outputs, 'curated')) AS n_curated,
    count(*) FILTER (list_contains(outputs, 'quarantine')) AS n_quarantine,
    count(*) FILTER (list_contains(outputs, 'duplicates')) AS n_duplicates,
    count(*) FILTER (len(outputs) > 1) AS overlapping,
    count(*) FILTER (outputs IS NULL) AS lost,
    count(*) FILTER (batch_id IS NULL) AS invented,
    CASE WHEN overlapping + lost + invented = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM envelopes FULL JOIN placed USING (source_object, source_row)
GROUP BY 1
