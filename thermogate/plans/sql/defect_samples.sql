-- uses: defect_rows
SELECT defect_code, row_number() OVER (PARTITION BY defect_code ORDER BY source_object, source_row) AS sample_number,
    population, count(*) OVER (PARTITION BY defect_code) AS defect_count,
    source_object, source_row, record_id, sensor_id
FROM defect_rows
QUALIFY sample_number <= 5
