-- uses: csv_cells
SELECT source_object, source_row,
    coalesce(cells[list_position(header, 'record_id')], '') AS record_id,
    coalesce(cells[list_position(header, 'sensor_id')], '') AS sensor_id,
    coalesce(cells[list_position(header, 'event_time')], '') AS event_time,
    coalesce(cells[list_position(header, 'ingest_time')], '') AS ingest_time,
    coalesce(cells[list_position(header, 'reading')], '') AS reading,
    coalesce(cells[list_position(header, 'unit')], '') AS unit,
    coalesce(cells[list_position(header, 'operator_email')], '') AS operator_email
FROM csv_cells
WHERE object_key = 'observations_a.csv'
