SELECT candidate_id, record_id, count(*) AS copies, count(DISTINCT r) AS distinct_rows
FROM candidate_rows r
WHERE record_id IS NOT NULL
GROUP BY candidate_id, record_id
HAVING count(*) > 1
