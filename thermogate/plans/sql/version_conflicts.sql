-- uses: judged_envelopes
SELECT record_id, count(*) AS versions, count(DISTINCT source_object) AS objects,
    count(DISTINCT row(sensor_id, event_ts, value_num, unit)) AS contents,
    arg_min(valid, place) AS winner_valid, count(*) FILTER (valid AND place > 1) AS valid_losers,
    NOT winner_valid AND valid_losers > 0 AS masked
FROM judged_envelopes
WHERE eligible
GROUP BY record_id
HAVING count(*) > 1
