SELECT id AS sensor_id, min(site) AS site, count(*) AS entries, count(DISTINCT site) AS distinct_sites
FROM (SELECT nullif(upper(regexp_replace(sensor_id, '^\p{Zs}+|\p{Zs}+$', '', 'g')), '') AS id, site FROM sensors)
WHERE id IS NOT NULL
GROUP BY id
