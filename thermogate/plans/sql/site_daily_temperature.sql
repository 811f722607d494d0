-- uses: curate_observations
SELECT coalesce(site, '') AS site, event_time_utc::DATE AS event_date, count(*) AS observations,
    count(DISTINCT sensor_id) AS sensors, count(*) FILTER (is_late) AS late_observations,
    min(temperature_c) AS min_c, max(temperature_c) AS max_c, avg(temperature_c) AS mean_c
FROM curate_observations
GROUP BY 1, 2
