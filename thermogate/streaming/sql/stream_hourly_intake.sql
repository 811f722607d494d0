-- uses: judged_envelopes
SELECT coalesce(site, '') AS site, date_trunc('hour', event_ts) AS hour_start, count(*) AS records,
    count(*) FILTER (lag_seconds > 900) AS late_records, max(lag_seconds) AS max_lag_seconds,
    CASE WHEN late_records * 20 <= records THEN 'PASS' ELSE 'FAIL' END AS status
FROM judged_envelopes
WHERE eligible AND ingest_ts BETWEEN event_ts AND TIMESTAMP '2026-02-09'
GROUP BY 1, 2
