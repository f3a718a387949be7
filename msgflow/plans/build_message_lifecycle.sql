-- uses: lifecycle
SELECT * FROM lifecycle
