-- uses: winning_envelopes
SELECT record_id, source_object, source_row, ingest_ts, versions FROM winning_envelopes
