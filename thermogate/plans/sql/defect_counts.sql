-- uses: defect_rows
SELECT defect_code, population, count(*) AS defect_count FROM defect_rows GROUP BY ALL
