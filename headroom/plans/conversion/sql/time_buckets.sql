-- The buckets of whole days from the reference date to the default; both ends are inclusive.
SELECT * FROM (VALUES
    (1, '<=5', -1e9, 5), (2, '6-90', 6, 90), (3, '91-179', 91, 179), (4, '180-365', 180, 365), (5, '>365', 366, 1e9)
) AS buckets (bucket_no, diff_bucket, fewest, most)
