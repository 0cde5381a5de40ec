-- uses: facts
SELECT * FROM facts
