SELECT * REPLACE (
    nullif(upper(regexp_replace(record_id, '^\p{Zs}+|\p{Zs}+$', '', 'g')), '') AS record_id,
    nullif(upper(regexp_replace(sensor_id, '^\p{Zs}+|\p{Zs}+$', '', 'g')), '') AS sensor_id
)
FROM candidate_rows
