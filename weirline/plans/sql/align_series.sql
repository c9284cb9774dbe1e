SELECT * FROM cell_pairs
