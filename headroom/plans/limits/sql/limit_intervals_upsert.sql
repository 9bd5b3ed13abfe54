-- uses: limit_intervals
SELECT * FROM limit_intervals
