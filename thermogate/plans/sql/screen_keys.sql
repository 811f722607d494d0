-- uses: judged_envelopes
SELECT source_object, source_row, record_id, eligible,
    key_faults[1] AS primary_reason, nullif(array_to_string(key_faults, ';'), '') AS all_reasons
FROM judged_envelopes
