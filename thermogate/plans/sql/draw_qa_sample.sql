-- uses: curate_observations
SELECT record_id, coalesce(c.site, '') AS site, sensor_id,
    (row_number() OVER (PARTITION BY coalesce(c.site, '') ORDER BY sha256(record_id)))::INTEGER AS sample_number,
    count(*) OVER (PARTITION BY coalesce(c.site, '')) AS site_population
FROM curate_observations c
ANTI JOIN (
    SELECT nullif(upper(regexp_replace(record_id, '^\p{Zs}+|\p{Zs}+$', '', 'g')), '') AS record_id FROM qa_reference
) USING (record_id)
QUALIFY sample_number <= 100
