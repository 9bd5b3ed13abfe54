-- uses: dunning_dates
SELECT * FROM dunning_dates
