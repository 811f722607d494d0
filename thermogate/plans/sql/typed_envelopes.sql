-- Every envelope with normalized ids, typed values and a flag for blank required fields.
SELECT * REPLACE (
        nullif(upper(regexp_replace(record_id, '^\p{Zs}+|\p{Zs}+$', '', 'g')), '') AS record_id,
        nullif(upper(regexp_replace(sensor_id, '^\p{Zs}+|\p{Zs}+$', '', 'g')), '') AS sensor_id,
        nullif(upper(regexp_replace(unit, '^\p{Zs}+|\p{Zs}+$', '', 'g')), '') AS unit
    ),
    coalesce(lower(parse_ok) = 'true', false) AS parsed,
    CASE WHEN regexp_full_match(reading, '[[:space:]]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[[:space:]]*')
            AND isfinite(try_cast(reading AS DOUBLE))
        THEN try_cast(reading AS DOUBLE) END AS value_num,
    CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ') AND event_time NOT LIKE '0000%'
        THEN try_strptime(event_time, '%Y-%m-%dT%H:%M:%SZ') END AS event_ts,
    CASE WHEN regexp_full_match(ingest_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ') AND ingest_time NOT LIKE '0000%'
        THEN try_strptime(ingest_time, '%Y-%m-%dT%H:%M:%SZ') END AS ingest_ts,
    list_bool_or(list_transform(
        [record_id, sensor_id, event_time, ingest_time, reading, unit],
        lambda field: regexp_full_match(coalesce(field, ''), '\p{Zs}*')
    )) AS has_blank
FROM envelopes
