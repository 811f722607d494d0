-- One row per input and output of a COMPLETE event; an edge is stripped where curation drops restricted fields.
-- uses: completed_outputs
SELECT DISTINCT used.namespace || '/' || used.name AS tail, uri AS head,
    coalesce(job_name = 'curate' AND name = 'curated.parquet', false) AS stripped
FROM (SELECT *, unnest(inputs) AS used FROM completed_outputs)
WHERE tail <> head
