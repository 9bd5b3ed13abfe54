"""Connected borrowers: users treated as a single risk because they share a client record or a court case."""
