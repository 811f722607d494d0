-- uses: curate_observations, staged_measurements
SELECT sensor_id, count(*) AS pairs, regr_slope(temperature_c, reference_c) AS gain,
    avg(reference_c) AS mean_reference_c, avg(temperature_c - reference_c) AS bias_c
FROM staged_measurements q
JOIN curate_observations c ON c.record_id = nullif(upper(regexp_replace(q.record_id, '^\p{Zs}+|\p{Zs}+$', '', 'g')), '')
WHERE reference_c IS NOT NULL
GROUP BY sensor_id
HAVING count(*) >= 3 AND count(DISTINCT reference_c) >= 2
