-- uses: defect_samples
SELECT (row_number() OVER (ORDER BY defect_count DESC, defect_code))::INTEGER AS position,
    defect_code, defect_count, source_object, source_row
FROM defect_samples
WHERE sample_number = 1 AND defect_code NOT IN ('DUPLICATE_VERSION', 'LATE_RETAINED')
ORDER BY 1
LIMIT 3
