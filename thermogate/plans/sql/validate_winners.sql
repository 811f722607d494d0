-- uses: winning_envelopes
SELECT record_id, valid, faults[1] AS primary_reason, nullif(array_to_string(faults, ';'), '') AS all_reasons
FROM winning_envelopes
