-- uses: judged_envelopes
SELECT * FROM judged_envelopes
JOIN (SELECT record_id, max(place) AS versions FROM judged_envelopes GROUP BY record_id) USING (record_id)
WHERE place = 1
