-- uses: quarantine_ledger
SELECT all_reasons, primary_reason, count(*) AS records,
    (SELECT count(*) FROM quarantine_ledger p WHERE p.primary_reason = q.primary_reason) AS primary_records,
    count(*) / (SELECT count(*) FROM quarantine_ledger) AS share
FROM quarantine_ledger q
GROUP BY all_reasons, primary_reason
