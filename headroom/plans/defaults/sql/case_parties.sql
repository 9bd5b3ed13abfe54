-- One row per party of an insolvency case.
SELECT case_id, origin_date, party.* FROM (SELECT *, unnest(parties) AS party FROM insolvency)
