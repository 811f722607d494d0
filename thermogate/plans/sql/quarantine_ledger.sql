-- uses: ledger_values
SELECT * EXCLUDE (place, reasons), reasons[1] AS primary_reason, array_to_string(reasons, ';') AS all_reasons
FROM ledger_values
WHERE len(reasons) > 0
