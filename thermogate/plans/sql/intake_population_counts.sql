-- uses: judged_envelopes
SELECT count(*) AS raw_records,
    count(*) FILTER (NOT parsed) AS parse_failures,
    count(*) FILTER (parsed) AS parsed_intake_records,
    count(*) FILTER (parsed AND NOT eligible) AS key_rejected_records,
    count(*) FILTER (eligible) AS key_eligible_records,
    count(*) FILTER (place = 1) AS winners_before_validity,
    count(*) FILTER (place > 1) AS duplicate_excess,
    count(*) FILTER (parsed AND has_blank) AS parsed_intake_required_failures,
    count(*) FILTER (place = 1 AND lag_seconds > 900 AND ingest_ts <= TIMESTAMP '2026-02-09')
        AS late_winners_before_curation
FROM judged_envelopes
