SELECT * FROM accepted_pairs
