-- uses: ranked_candidates
SELECT * EXCLUDE (rn) FROM ranked_candidates WHERE rn = 1
