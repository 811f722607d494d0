-- uses: judged_envelopes, staged_record_audit
WITH ranked AS (
    SELECT e.*, status <> 'OK' AS withdrawn,
        min(place) FILTER (status = 'OK') OVER (PARTITION BY record_id) AS best_remaining
    FROM judged_envelopes e JOIN staged_record_audit USING (source_object)
),
placed AS (
    SELECT *,
        CASE WHEN place > 1 THEN 'SUPERSEDED' WHEN eligible AND valid THEN 'CURATED' ELSE 'QUARANTINED' END AS old_place,
        CASE WHEN withdrawn THEN 'WITHDRAWN' WHEN place > best_remaining THEN 'SUPERSEDED'
            WHEN eligible AND valid THEN 'CURATED' ELSE 'QUARANTINED' END AS new_place
    FROM ranked
)
SELECT source_object, source_row, record_id, old_place, new_place,
    CASE WHEN new_place = 'CURATED' THEN CAST(round(celsius * 100) / 100 AS DECIMAL(8, 2)) END AS temperature_c,
    CASE WHEN new_place = 'QUARANTINED' THEN array_to_string(faults, ';') END AS all_reasons
FROM placed
WHERE old_place <> new_place
