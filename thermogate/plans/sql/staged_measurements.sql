SELECT * FROM qa_reference WHERE batch_id IN (SELECT batch_id FROM envelopes)
