-- One row per output of a COMPLETE event, with the event's job and inputs.
SELECT job_name, inputs, made.namespace || '/' || made.name AS uri, made.*
FROM (SELECT job_name, inputs, unnest(outputs) AS made FROM lineage_events WHERE event_type = 'COMPLETE')
