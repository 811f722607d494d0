-- Every data record of a raw CSV file as a list of cells, beside the cells of the file's header.
-- uses: raw_files
WITH records AS (
    SELECT batch_id, object_key, object_uri AS source_object, generate_subscripts(pieces, 1) - 1 AS source_row,
        list_transform(
            regexp_extract_all(unnest(pieces) || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda cell: CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
        ) AS cells
    FROM raw_files
    WHERE object_key LIKE '%.csv'
)
SELECT *, first(cells) OVER (PARTITION BY source_object ORDER BY source_row) AS header
FROM records
QUALIFY source_row > 0
