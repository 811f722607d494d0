-- uses: ledger_values
SELECT loser.* EXCLUDE (raw_payload, place, reasons),
    winner.source_object AS winner_source_object, winner.source_row AS winner_source_row,
    winner.source_sha256 AS winner_source_sha256, 'SUPERSEDED' AS reason, loser.raw_payload
FROM ledger_values loser JOIN ledger_values winner ON loser.record_id = winner.record_id
WHERE loser.place > 1 AND winner.place = 1
