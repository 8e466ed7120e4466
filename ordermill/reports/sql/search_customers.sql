-- The spend rows that each of four terms finds.
SELECT term, s.*
FROM customer_spend s JOIN (VALUES ('KRA'), ('ÎLE'), (' co'), ('.')) terms(term)
    ON contains(lower(name), lower(term)) OR contains(lower(region), lower(term))
