-- uses: bureau_double_trigger
SELECT * FROM bureau_double_trigger
