-- uses: dense
SELECT * FROM dense
