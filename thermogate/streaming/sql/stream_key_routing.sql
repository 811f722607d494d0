-- uses: screen_keys
SELECT source_object, coalesce(primary_reason, 'ELIGIBLE') AS route, count(*) AS records,
    min(source_row) AS first_row, max(source_row) AS last_row
FROM screen_keys
GROUP BY ALL
