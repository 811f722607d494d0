-- uses: typed_envelopes, listed_objects
SELECT source_object, s.records, parse_failures,
    CASE WHEN count(uri) = 0 THEN 'UNLISTED'
        WHEN bool_or(digests IS DISTINCT FROM [sha256]) THEN 'INPUT_INTEGRITY'
        WHEN bool_or(s.records IS DISTINCT FROM l.records) THEN 'ROW_COUNT'
        WHEN bool_or(ordinals <> generate_series(1, s.records)) THEN 'ORDINALS'
        ELSE 'OK' END AS status
FROM (
    SELECT source_object, count(*) AS records, count(*) FILTER (NOT parsed) AS parse_failures,
        list(DISTINCT source_sha256) AS digests, list(source_row ORDER BY source_row) AS ordinals
    FROM typed_envelopes GROUP BY source_object
) s
LEFT JOIN listed_objects l ON uri = source_object
GROUP BY 1, 2, 3
