-- uses: csv_cells
WITH records AS (
    SELECT batch_id, source_object, source_row, cells[list_position(header, 'record_id')] AS id,
        coalesce(cells[list_position(header, 'reference_c')], '') AS cell,
        CASE WHEN regexp_full_match(cell, '[[:space:]]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[[:space:]]*')
            THEN try_cast(cell AS DECIMAL(8, 2)) END AS reference_c,
        cell = '' OR reference_c IS NOT NULL AS value_ok
    FROM csv_cells
    WHERE object_key = 'qa_reference.csv'
)
SELECT batch_id, source_row, nullif(upper(regexp_replace(id, '^\p{Zs}+|\p{Zs}+$', '', 'g')), '') AS record_id,
    reference_c, value_ok, bool_and(value_ok) OVER (PARTITION BY source_object) AS file_ok
FROM records
